from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from panelcast.sources.batches import BatchTable
from panelcast.sources.delimited import write_delimited
from panelcast.sources.inputs import Inputs
from panelcast.sources.schemas import INPUT_SCHEMAS, SchemaError
from panelcast.workspace import Workspace
from tests.compare import assert_rows_equal

# Synthetic values that a CSV writer or reader is likely to mishandle.
EDGE_CASE_TEXTS = [None, "", " ", " 骨澄\t", '"', '""', 'a"|"b', "a,b", "\\", 'x\\"']
EDGE_CASE_TEXTS += ["a\nb", "a\r\nb", "\r", '"\0', "#1", "NA", "pack_id"]


@pytest.mark.parametrize(
    "name, separator", [("pack_reference.txt", "|"), ("pack_reference.csv", ",")]
)
def test_delimited_round_trip_preserves_all_values(
    spark, table, tmp_path, name, separator
):
    rows = [(text, text, 0.1 + 0.2, text) for text in EDGE_CASE_TEXTS] + [
        (None,) * 4,
        ("0000012", "A", 1e-300, "x"),
    ]
    write_delimited(
        table(INPUT_SCHEMAS["pack_reference"], *rows).repartition(3),
        str(tmp_path / name),
        separator,
    )
    assert_rows_equal(Inputs(spark, tmp_path)["pack_reference"], rows)


@pytest.mark.parametrize("name", ["province_feed", "market_audit"])
def test_inputs_can_be_read_from_csv(spark, small_dir, tmp_path, name):
    source_df = Inputs(spark, small_dir)[name]
    write_delimited(source_df, str(tmp_path / f"{name}.csv"))
    assert_rows_equal(Inputs(spark, tmp_path)[name], source_df)


@pytest.mark.parametrize(
    "header",
    ["pack_id|local_name|pack_size|nfc123_code", "pack_id|nfc123_code|pack_size"],
)
def test_file_with_mismatched_header_is_rejected(spark, tmp_path, header):
    table_dir = tmp_path / "pack_reference.txt"
    table_dir.mkdir()
    (table_dir / "a.txt").write_text(
        "pack_id|nfc123_code|pack_size|local_name\n1|A|2|x\n1|A|2|y\n"
    )
    (table_dir / "b.txt").write_text(f"{header}\n1|A|2|x\n")
    with pytest.raises(Exception, match="(?i)header"):
        Inputs(spark, tmp_path)["pack_reference"].collect()


def test_large_file_is_split_into_partitions_unless_marked_multiline(spark, tmp_path):
    session = spark.newSession()
    table_dir = tmp_path / "pack_reference.txt"
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    table_dir.mkdir()
    lines = "pack_id|nfc123_code|pack_size|local_name\n" + "1|A|2|x\n" * 1000
    (table_dir / "a.txt").write_text(lines)
    loaded_df = Inputs(session, tmp_path)["pack_reference"]
    assert (
        loaded_df.count() == 1000
        and loaded_df.select(spark_partition_id()).distinct().count() > 5
    )

    (table_dir / "a.txt").write_text(f'{lines}2|A|2|"x\ny"\n')
    with pytest.raises(Exception, match="MALFORMED"):
        Inputs(session, tmp_path)["pack_reference"].select("pack_id").collect()
    (table_dir / "_MULTI_LINE").touch()
    assert_rows_equal(
        Inputs(session, tmp_path)["pack_reference"].filter("pack_id = '2'"),
        [("2", "A", 2.0, "x\ny")],
    )


def test_schema_error_reports_table_name_and_all_violations(spark, table, tmp_path):
    invalid_df = table("pchc int, province string, city string", (1, "a", "b"))
    invalid_df.write.parquet(f"{tmp_path}/outlet_covariates.parquet")
    expected_message = "outlet_covariates: column pchc is int, expected string; column est_income is missing"
    with pytest.raises(SchemaError, match=expected_message):
        Inputs(spark, tmp_path).check("outlet_covariates")
    with pytest.raises(SchemaError, match="sku_lookup: no such table"):
        Inputs(spark, tmp_path).check("sku_lookup")


def test_compatible_numeric_types_and_extra_columns_are_accepted(
    spark, table, tmp_path
):
    source_df = table(
        "note string, molecule_desc string, molecule_id smallint, pack_id string",
        ("x", "A", 7, "012"),
    )
    source_df.write.parquet(f"{tmp_path}/pack_molecules.parquet")
    loaded_df = Inputs(spark, tmp_path)["pack_molecules"]
    assert loaded_df.schema == INPUT_SCHEMAS["pack_molecules"]
    assert_rows_equal(loaded_df, [("012", 7, "A")])


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, table, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), "x int")
    assert batch_table.read().isEmpty()
    for batch_id in (0, 1, 1):
        batch_table.write(table("x int", (batch_id,)), batch_id)
    no_marker_writer = table("x int", (2,)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{tmp_path}/batch=2")
    assert_rows_equal(batch_table.read(), [(0,), (1,)])


def test_intermediate_tables_are_saved_to_checkpoint_dir(spark, table):
    saved_df = Workspace(spark).save(table("x int", (1,)), "one")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in saved_df.inputFiles()
    )


def test_workspace_is_created_lazily_in_warehouse_without_checkpoint_dir(
    spark, tmp_path
):
    stub_session = SimpleNamespace(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={"spark.sql.warehouse.dir": str(tmp_path)},
    )
    stub_session.sparkContext = SimpleNamespace(getCheckpointDir=lambda: None)
    workspace = Workspace(stub_session)
    assert list(tmp_path.iterdir()) == []
    assert [workspace.folder.path] == [str(path) for path in tmp_path.iterdir()]
