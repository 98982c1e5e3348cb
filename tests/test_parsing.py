"""Test parsing of raw listing text. The malformed values are synthetic."""

import pytest
from shelfline.listings.intake import take_in
from shelfline.listings.parsing import (
    restore_raw_listings,
    parse_listings,
    map_to_published_paths,
    add_level_columns,
)
from shelfline.listings.repair import (
    repair_values,
    filter_and_repair_listings,
    split_by_identifiers,
)
from shelfline.listings.rules import (
    WAREHOUSE_RULES,
    parse_valid_listings,
    add_reject_reason,
)
from shelfline.quality.feed import enforce_gate, build_gate_report
from shelfline.sources.filesystem import exists
from shelfline.sources.tables import DataFolder
from shelfline.warehouse.star import round_rating
from tests.support import assert_same_rows, listings, rows_of


def read(spark, column, raw_values, *output_columns):
    """Map each raw value to its parsed output columns, setting it as `column` of an otherwise valid listing."""
    parsed_df = parse_listings(
        listings(spark, *({column: value} for value in raw_values))
    )
    return dict(
        zip(raw_values, rows_of(parsed_df.orderBy("src_order"), *output_columns))
    )


def test_parses_prices(spark):
    expected = {
        "₹1,39,900": (139900, False),
        " ₹ 176.635\xa0": (176.64, False),
        "-₹0.005": (-0.01, False),
        "99999999.994": (99999999.99, False),
        "0" * 60 + "1." + "4" * 60: (1.44, False),
        **dict.fromkeys([None, "", "\u3000\n", "N/A", "nan"], (None, False)),
        **dict.fromkeys(
            ["$5", "₹", "1e3", "5.", ".5", "+5", "1 000", "١٢", "NaN", " NA"],
            (None, True),
        ),
        **dict.fromkeys(["99999999.995", "9" * 60], (None, True)),
    }
    assert (
        read(spark, "actual_price", expected, "actual_price", "unreadable") == expected
    )


def test_parses_discounts_without_clamping(spark):
    expected = {
        "64%": (64, False),
        "140%": (140, False),
        None: (None, False),
        "1,200%": (None, True),
    }
    assert (
        read(
            spark, "discount_percentage", expected, "discount_percentage", "unreadable"
        )
        == expected
    )


def test_ratings_are_not_rounded_or_flagged_unreadable(spark):
    expected = {"5.004": (5.004, False), "1000": (1000, False)}
    expected |= dict.fromkeys(
        [None, "junk", "4,2", "4d", "NaN", "Infinity"], (0, False)
    )
    assert read(spark, "rating", expected, "rating", "unreadable") == expected


def test_ratings_are_validated_and_rounded_at_full_precision(spark):
    expected = {
        **dict.fromkeys(
            [
                "5.0000000000000001",
                "5." + "0" * 50 + "1",
                "-0." + "0" * 50 + "1",
                "9" * 50,
            ],
            None,
        ),
        **{
            "4.12499999999999999": 4.12,
            "4.124" + "9" * 50: 4.12,
            "0" * 50 + "5." + "0" * 50: 5,
        },
    }
    rounded_df = round_rating(
        parse_valid_listings(listings(spark, *({"rating": text} for text in expected)))
    )
    actual = dict(rows_of(rounded_df, "src_order", "rating"))
    assert [actual.get(i + 1) for i in range(len(expected))] == list(expected.values())


def test_missing_markers_are_configurable(spark):
    overrides = {
        "product_id": "NA",
        "product_name": "(?)",
        "category": "(?)",
        "rating_count": "NaN",
        "rating": "-1",
    }
    parsed_df = parse_listings(
        listings(spark, overrides), missing_markers=["NaN", "(?)", "-1"]
    )
    columns = (
        "product_id",
        "product_name",
        "cat_depth",
        "rating_count",
        "rating",
        "unreadable",
    )
    assert rows_of(parsed_df, *columns) == [("NA", None, 0, 0, 0, False)]


def test_parses_review_counts(spark):
    expected = {"1,07,687": (107687, False), None: (0, False), "N/A": (0, False)}
    expected |= dict.fromkeys(["many", "12.0", "2147483648", ","], (None, True))
    assert (
        read(spark, "rating_count", expected, "rating_count", "unreadable") == expected
    )


def test_parses_categories(spark):
    expected = {
        "A|B|C": ("A|B|C", "C", 3),
        " A ||B\t| \xa0C|": ("A|B|C", "C", 3),
        "A|B\n": ("A|B", "B", 2),
        "Pots, Pans & Lids|x  y": ("Pots, Pans & Lids|x  y", "x  y", 2),
        "1|2|3|4|5|6|7|8": ("1|2|3|4|5|6|7|8", "8", 8),
        " NA": ("NA", "NA", 1),
        **dict.fromkeys([None, "NA", "", " ", "| |"], ("", None, 0)),
    }
    assert (
        read(spark, "category", expected, "category_path", "cat_leaf", "cat_depth")
        == expected
    )


def test_long_categories_are_not_truncated(spark):
    padded_path = "a" + " " * 300_000 + "b |c"
    deep_path = "|".join(["level"] * 50_000)
    assert read(spark, "category", [padded_path, deep_path], "cat_depth") == {
        padded_path: (2,),
        deep_path: (50_000,),
    }


def test_level_column_count_can_be_set_or_inferred(spark):
    parsed_df = parse_listings(
        listings(spark, {"category": "A|B|C"}, {"category": "A"})
    ).select("category_path")
    assert rows_of(add_level_columns(parsed_df, 2)) == [
        ("A|B|C", "A", "B"),
        ("A", "A", None),
    ]
    assert add_level_columns(parsed_df, None).columns == [
        "category_path",
        "cat_l1",
        "cat_l2",
        "cat_l3",
    ]


def test_published_path_repeats_leaf_category(spark):
    parsed_df = parse_listings(
        listings(spark, {"category": "A|B|C"}, {"category": "X|X"}, {"category": None})
    )
    expected = [
        ("A|B|C", 3, "A|B|C|C", 4, 1),
        ("X|X", 2, "X|X|X", 3, 1),
        ("", 0, "", 0, 1),
    ]
    assert_same_rows(rows_of(map_to_published_paths(parsed_df)), expected)


def test_parse_and_restore_round_trip(spark, awkward_dir):
    raw_df = DataFolder(spark, awkward_dir).listings
    assert_same_rows(
        rows_of(restore_raw_listings(parse_listings(raw_df))), rows_of(raw_df)
    )


def test_reject_reason_is_first_failed_rule(spark):
    cases = [
        ({"discounted_price": "₹250", "rating": "5", "product_id": "🌟" * 50}, None),
        (
            {
                "discounted_price": "-1",
                "discount_percentage": None,
                "category": "🌟" * 255,
            },
            None,
        ),
        ({"product_name": " ", "rating": "9"}, "identity"),
        ({"actual_price": "$5"}, "parse"),
        ({"actual_price": None}, "price_order"),
        ({"rating": "5.004"}, "rating_range"),
        ({"category": "1|2|3|4|5|6|7|8"}, "depth"),
        ({"category": "|"}, "path"),
        ({"product_id": "x" * 51}, "id_length"),
        ({"category": "A|" + "x" * 256}, "level_length"),
    ]
    validated_df = add_reject_reason(
        parse_listings(listings(spark, *(overrides for overrides, _ in cases))),
        WAREHOUSE_RULES,
    )
    assert rows_of(validated_df.orderBy("src_order"), "reject_reason") == [
        (reason,) for _, reason in cases
    ]


def test_intake_accounts_for_all_listings_and_deletes_temp_files(spark):
    raw_df = listings(
        spark,
        {},
        {"rating_count": "900"},
        {"rating": "7"},
        {"rating": "7"},
        {"product_id": None},
    )
    with take_in(parse_listings(raw_df)) as intake:
        assert rows_of(intake.best, "src_order") == [(2,)]
        assert intake.tally() == {None: 2, "rating_range": 2, "identity": 1}
        assert_same_rows(
            rows_of(intake.rejected, *raw_df.columns),
            rows_of(raw_df.filter("src_order > 2")),
        )
        temp_files = intake.outcome.inputFiles()
    assert temp_files and not any(exists(spark, path) for path in temp_files)


def test_dropped_listings_report_missing_columns(spark):
    raw_df = listings(
        spark, {}, {"product_id": "NA"}, {"product_id": None, "product_name": "\xa0"}
    )
    valid_df, dropped_df = split_by_identifiers(raw_df)
    assert rows_of(valid_df, "src_order") == [(1,)]
    assert rows_of(dropped_df, "src_order", "missing_columns") == [
        (2, "product_id"),
        (3, "product_id,product_name"),
    ]


def test_repairs_invalid_values(spark):
    raw_df = listings(
        spark,
        {"rating": "junk"},
        {"discounted_price": "-₹100", "discount_percentage": "140%"},
        {"discounted_price": "₹300"},
        {"actual_price": "₹300", "discount_percentage": None, "rating": "7.5"},
        {"discounted_price": "0", "actual_price": "$5", "discount_percentage": "-1"},
        {"discounted_price": None, "actual_price": "-1"},
    )
    columns = (
        "discounted_price",
        "actual_price",
        "discount_percentage",
        "rating",
        "repaired",
    )
    assert rows_of(filter_and_repair_listings(parse_listings(raw_df)), *columns) == [
        (100, 250, 60, 0, False),
        (250, 250, 0, 4.2, True),
        (250, 250, 60, 4.2, True),
        (100, 300, 66.67, 0, True),
        (0, 0, 0, 4.2, True),
    ]


def test_repair_is_idempotent(spark, awkward_dir):
    repaired_df = filter_and_repair_listings(
        parse_listings(DataFolder(spark, awkward_dir).listings)
    )
    assert not repaired_df.filter("repaired").isEmpty()
    assert repair_values(repaired_df).filter("repaired").isEmpty()
