"""Check job results on the supplied tables against reference SQL, and query plans of the pure Spark SQL jobs."""

import html
import re

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from panelcast.llm import jobs, sql
from tests.compare import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "repeated_passages", "repetition_verdicts", "archived_pages"],
)
def test_job_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql.load_query(name)).to_arrow_table()
    assert_rows_equal(
        getattr(jobs, name)(spark, small_dir).select(expected.column_names),
        collect_rows(expected),
    )


def test_page_texts_extracts_articles_from_supplied_pages(spark, data_dir):
    def extract_article_text(page_html):
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )

    expected = [
        (row.page_id, extract_article_text(row.html))
        for row in jobs.read_table(spark, data_dir, "pages").collect()
    ]
    assert_rows_equal(
        jobs.page_texts(spark, data_dir).select("page_id", "text"), expected
    )


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.training_conversations])
def test_plans_have_no_python_execution_or_cross_joins(
    spark, small_dir, tmp_path, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    job(spark, small_dir).write.parquet(f"{tmp_path}/result")
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )
