from panelcast.operators.molecules import (
    find_market_definition_gaps,
    refresh_molecule_labels,
)
from panelcast.workspace import Workspace
from tests.compare import assert_rows_equal

MOLECULES_SCHEMA = "pack_id string, molecule_id bigint, molecule_desc string"


def test_refreshed_labels_include_all_dictionary_matches_and_na_for_unmatched(table):
    pack_molecules_df = table(
        MOLECULES_SCHEMA,
        ("1", 1, "A"),
        ("2", 2, "B"),
        ("02", 2, "B"),
        ("2", 9, "Z"),
        (None, None, None),
    )
    dictionary_df = table(
        "molecule_id bigint, molecule_desc string",
        (1, "A"),
        (2, "b"),
        (2, "B "),
        (None, "N"),
        (5, "E"),
    )
    expected = [
        ("0000001", "A", 0, 0, "A", False),
        ("0000002", "B +B +b+b+NA", 1, 2, "B+B+Z", True),
        (None, "N", 0, 0, "NA", True),
    ]
    assert_rows_equal(
        refresh_molecule_labels(pack_molecules_df, dictionary_df), expected
    )


def test_gaps_are_non_market_packs_containing_a_market_molecule(spark, table):
    molecules_by_pack = {
        "1": [1, 2],
        "2": [3],
        "3": [2, 1, 1],
        "4": [2, 3, 4, None],
        "5": [4],
        None: [1],
    }
    pack_molecules_df = table(
        MOLECULES_SCHEMA,
        *[
            (pack, molecule, None)
            for pack, molecules in molecules_by_pack.items()
            for molecule in molecules
        ],
    )
    market_packs_df = table(
        "mkt string, pack_id string", ("CA", "0000001"), ("CA", "0000002")
    )
    measures_schema = "y2020q1_renminbi double, y2031q4_renminbi double, y2032q1_renminbi double, y2032q1_unit double"
    audit_df = table(
        f"pack_id string, {measures_schema}", *[("0000003", None, 5.0, -1.0, 99.0)] * 2
    )
    expected = [
        ("CA", "0000003", 2, 2, True, 8.0, "2031Q4"),
        ("CA", "0000004", 3, 2, False, 0.0, None),
    ]
    assert_rows_equal(
        find_market_definition_gaps(
            pack_molecules_df, market_packs_df, audit_df, Workspace(spark)
        ),
        expected,
    )
