"""Tests for bronze ingestion of landing files. All valid and malformed data is synthetic."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopstrata.bronze.clickstream import ingest_clickstream
from shopstrata.bronze.csv_sources import ingest_csv, ingest_csv_sources
from shopstrata.bronze.fill_rates import compute_column_fill_stats
from shopstrata.bronze.landed_keys import profile_json_keys
from shopstrata.bronze.loads import INGESTED_AT, try_load, get_quarantine_table_name
from shopstrata.bronze.review_feed import ingest_review_feed
from shopstrata.config import CsvGroup, CsvSource, ReviewFeedSource
from shopstrata.landing.review_lines import review_feed_cap
from shopstrata.runtime import session_settings
from shopstrata.shop import Shop
from shopstrata.sources.csv_files import read_csv, sanitize_names
from shopstrata.sources.json_lines import read_numbered_lines
from shopstrata.sources.lakehouse import BRONZE, Lakehouse
from shopstrata.sources.listing import folder_manifest
from tests.awkward_tables import TEXTS
from tests.comparison import sorted_rows
from tests.landing_files import to_csv_text, write_landing_file

NOTES_SOURCE = CsvSource("notes", "id int, note string")
PLACES_SOURCE = CsvSource("places", "city string")


def read_bronze_rows(lake, table, *columns):
    return sorted_rows(
        lake.read(BRONZE, table).drop(INGESTED_AT).selectExpr(*columns or "*")
    )


def test_headers_are_sanitized_to_valid_column_names():
    headers = [
        "Stock Code",
        "stock,code",
        "_Qty (units)",
        "( )",
        None,
        "País.Name",
        " a__b ",
    ]
    assert " ".join(sanitize_names(headers)) == (
        "Stock_Code stock_code_2 Qty_units unnamed_column unnamed_column_2 País.Name a__b"
    )


@given(st.lists(st.text("aA_2 ,(\n", max_size=4)))
def test_sanitize_names_is_idempotent_and_returns_unique_names(headers):
    names = sanitize_names(headers)
    assert len({name.lower() for name in names}) == len(headers)
    assert sanitize_names(names) == names


def test_csv_schema_is_inferred_and_bom_is_stripped(lake):
    text = '\N{BYTE ORDER MARK}"Unit Price",a.b,\n1.5,x,7\n,"",8\n'
    ingest_csv(
        lake, write_landing_file(lake.config, "prices.csv", text), CsvSource("prices")
    )
    assert lake.read(BRONZE, "prices").dtypes == [
        ("Unit_Price", "double"),
        ("a.b", "string"),
        ("unnamed_column", "int"),
        (INGESTED_AT, "timestamp"),
    ]
    stats_df = compute_column_fill_stats(lake, ["prices"]).select(
        "column_no", "filled_count", "char_count"
    )
    assert sorted_rows(stats_df) == [(1, 1, None), (2, 1, 1), (3, 2, None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_free_text_is_preserved(lake, line_end):
    rows = list(enumerate([*TEXTS, "long " * 10_000]))
    path = write_landing_file(
        lake.config, "notes.csv", to_csv_text(["id", "note"], rows, line_end)
    )
    ingest_csv(lake, path, NOTES_SOURCE)
    assert read_bronze_rows(lake, "notes") == [
        (note_id, text or None) for note_id, text in rows
    ]


@pytest.mark.parametrize(
    ("last_note", "multiline"), [('say "hi"', False), ("two\nlines", True)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, lake, last_note, multiline
):
    rows = list(enumerate(["a, b"] * 99 + [last_note]))
    path = write_landing_file(
        lake.config, "notes.csv", to_csv_text(["id", "note"], rows)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        notes_df = read_csv(spark, path, NOTES_SOURCE.schema, multiline=multiline)
        actual = sorted_rows(notes_df.selectExpr("id", "note", "spark_partition_id()"))
    assert [row[:2] for row in actual] == rows
    assert (len({partition_id for *_, partition_id in actual}) == 1) == multiline


@pytest.mark.parametrize(
    "source",
    [CsvSource("places"), replace(PLACES_SOURCE, multiline=False), PLACES_SOURCE],
    ids=["inferred", "line by line", "multi-line"],
)
@pytest.mark.parametrize(
    "more", ["", ",,", ',"' + "a\n" * 300 + '"'], ids=["fit", "unfit", "long"]
)
def test_part_files_require_matching_headers(lake, source, more):
    source = replace(source, multiline=source.multiline or "\n" in more)
    extra_fields = ",x" * more.count(",")
    write_landing_file(
        lake.config,
        "places/1.csv",
        f"\N{BYTE ORDER MARK}city,state{more}\nrio,RJ{extra_fields}\n",
    )
    write_landing_file(
        lake.config,
        "places/2.csv",
        f"\N{BYTE ORDER MARK}city,state{more}\nnatal,RN{extra_fields}\n",
    )
    ingest_places = partial(
        ingest_csv, lake, lake.config.landing_path("places"), source
    )
    assert try_load("places", ingest_places).rows == 2
    write_landing_file(
        lake.config, "places/3.csv", f"state,city{more}\nBA,salvador{extra_fields}\n"
    )
    assert try_load("places", ingest_places).outcome == "failed"
    assert read_bronze_rows(lake, "places", "city", "state") == [
        ("natal", "RN"),
        ("rio", "RJ"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingests_csv_with_all_fields_quoted(lake, line_end):
    text = line_end.join(['"id","note"', '"1","a\r\nb"', '"2","c"', ""])
    ingest_csv(lake, write_landing_file(lake.config, "notes.csv", text), NOTES_SOURCE)
    assert read_bronze_rows(lake, "notes", "id", "note") == [(1, "a\r\nb"), (2, "c")]


def test_keep_empty_text_distinguishes_empty_string_from_null(spark, lake):
    lake = Lakehouse(spark, replace(lake.config, keep_empty_text=True))
    ingest_csv(
        lake,
        write_landing_file(lake.config, "notes.csv", 'note,id\n"",1\n,2\n'),
        NOTES_SOURCE,
    )
    assert read_bronze_rows(lake, "notes", "id", "note") == [(1, ""), (2, None)]


@pytest.mark.parametrize("multiline", [False, True])
def test_records_with_wrong_field_count_or_type_are_quarantined(lake, multiline):
    source = replace(NOTES_SOURCE, multiline=multiline)
    path = write_landing_file(
        lake.config, "notes.csv", "id,note\n1,fine\n2\n3,one,too many\nn/a,x\n5,\n"
    )
    result = ingest_csv(lake, path, source)
    assert (result.rows, result.quarantined) == (2, 3)
    assert read_bronze_rows(lake, "notes") == [(1, "fine"), (5, None)]
    quarantined = read_bronze_rows(lake, get_quarantine_table_name("notes"), "raw_line")
    assert quarantined == [("2",), ("3,one,too many",), ("n/a,x",)]

    ingest_csv(
        lake, write_landing_file(lake.config, "mended.csv", "id,note\n1,fine\n"), source
    )
    assert read_bronze_rows(lake, get_quarantine_table_name("notes")) == []


def test_save_modes(lake):
    path = write_landing_file(lake.config, "notes.csv", "id,note\n1,a\n1,a\n")
    wider_path = write_landing_file(lake.config, "wider.csv", "id,note,more\n1,a,b\n")
    for input_path, mode, expected_outcome, expected_count in [
        (path, "errorifexists", "written", 2),
        (path, "append", "written", 4),
        (path, "ignore", "ignored", 4),
        (path, "errorifexists", "failed", 4),
        (wider_path, "append", "failed", 4),
        (wider_path, "overwrite", "written", 1),
    ]:
        result = try_load(
            "notes", partial(ingest_csv, lake, input_path, NOTES_SOURCE, mode)
        )
        assert (result.outcome, lake.read(BRONZE, "notes").count()) == (
            expected_outcome,
            expected_count,
        )


def test_folder_manifest_is_not_recursive(spark, lake):
    for name in [
        "top.csv",
        "a b/2.csv",
        "a b/1.csv",
        "a b/old/0.csv",
        "loud/1.CSV",
        "stray/1.csv",
    ]:
        write_landing_file(lake.config, name, "id\n1\n")
    Path(lake.config.landing_path("hollow")).mkdir()
    manifest_df = folder_manifest(
        spark, lake.config.landing_path(), ["a b", "loud", "absent"]
    )
    assert sorted_rows(manifest_df) == [
        ("a b", 2, "1.csv", "ready"),
        ("absent", 0, None, "no_csv"),
        ("hollow", 0, None, "unmapped"),
        ("loud", 0, None, "no_csv"),
        ("stray", 1, "1.csv", "unmapped"),
    ]


def test_failed_source_is_isolated_and_creates_no_table(spark, lake):
    marketplace = CsvGroup(
        "shop", {name: CsvSource(name) for name in ("sound", "textual")}
    )
    retail = CsvGroup(
        "years", {name: CsvSource(name, path=f"{name}.csv") for name in ("y1", "y2")}
    )
    lake = Lakehouse(
        spark, replace(lake.config, marketplace=marketplace, retail=retail)
    )
    for name in [
        "shop/sound/a.csv",
        "shop/textual/a.txt",
        "shop/stray/a.csv",
        "years/y2.csv",
    ]:
        write_landing_file(lake.config, name, "id\n1\n")
    write_landing_file(lake.config, "shop/sound/b.csv", "id\n2\n3\n")
    outcomes = {
        outcome.source_name: outcome[2:5] for outcome in ingest_csv_sources(lake)
    }
    assert outcomes == {
        "sound": ("ok", None, 1),
        "textual": ("skipped", "no_csv", None),
        "stray": ("skipped", "no_mapping", None),
        "y1": ("failed", "load_error", None),
        "y2": ("ok", None, 1),
    }
    assert [name for name in outcomes if lake.exists(BRONZE, name)] == ["sound", "y2"]


def test_clickstream_loads_values_as_strings_and_quarantines_malformed_lines(lake):
    lines = '{"event_id": 7, "timestamp": "2024-01-01T00:00:00", "device": ""}\n{"event_id": \n'
    write_landing_file(lake.config, "clickstream/part.json", lines)
    result = ingest_clickstream(lake)
    assert read_bronze_rows(
        lake, result.table, "event_id", "timestamp", "device", "referrer"
    ) == [("7", "2024-01-01T00:00:00", "", None)]
    assert read_bronze_rows(
        lake, get_quarantine_table_name(result.table), "raw_line"
    ) == [('{"event_id": ',)]


def test_review_feed_preserves_all_keys_and_reconciles_line_counts(lake):
    review = {
        "title": "Fine",
        "Title": "Loud",
        "rating": 4,
        "images": [{"width": 9}],
        "size": "M",
    }
    lines = [json.dumps(review), " \t", '{"title": 5, "rating": 4.5}', "[1]", '{"cut']
    write_landing_file(lake.config, lake.config.reviews.subpath, "\n".join(lines))
    result = ingest_review_feed(lake)
    assert (result.rows, result.skipped, result.quarantined) == (2, 1, 2)
    nested_exprs = (
        "string(_other_keys['size'])",
        "to_json(images)",
        "string(_other_keys['Title'])",
    )
    columns = "line_no", "title", "rating", *nested_exprs
    assert read_bronze_rows(lake, result.table, *columns) == [
        (1, "Fine", 4.0, "M", '[{"width":9}]', "Loud"),
        (3, "5", 4.5, None, None, None),
    ]
    assert read_bronze_rows(
        lake, get_quarantine_table_name(result.table), "line_no"
    ) == [(4,), (5,)]


def test_appending_reviews_preserves_schema_and_continues_line_numbers(lake):
    ingest_review_feed(
        lake, write_landing_file(lake.config, "monday.jsonl", '{"rating": 4}\n')
    )
    append_path = write_landing_file(
        lake.config, "tuesday.jsonl", '{"rating": "good", "size": "M"}\n'
    )
    result = ingest_review_feed(lake, append_path, mode="append")
    assert read_bronze_rows(
        lake, result.table, "line_no", "rating", "to_json(_other_keys)"
    ) == [
        (1, 4, "{}"),
        (2, None, '{"rating":"good","size":"M"}'),
    ]


def test_many_extra_keys_are_preserved_without_schema_change(lake):
    narrow_result = ingest_review_feed(
        lake, write_landing_file(lake.config, "narrow.jsonl", "{}")
    )
    original_dtypes = lake.read(BRONZE, narrow_result.table).dtypes
    extra_fields = {f"key_{index:03}": index for index in range(200)}
    path = write_landing_file(
        lake.config, "wide.jsonl", json.dumps({"rating": 4, **extra_fields})
    )
    wide_result = ingest_review_feed(lake, path)
    assert lake.read(BRONZE, wide_result.table).dtypes == original_dtypes
    ((rating, other_keys_json),) = read_bronze_rows(
        lake, wide_result.table, "rating", "to_json(_other_keys)"
    )
    assert (rating, json.loads(other_keys_json)) == (4, extra_fields)


def test_numeric_precision_is_preserved_and_duplicate_keys_use_last_value(spark, lake):
    values = ["-1e2", "1.50", "12345678901234567890.5", '{"a":[1.10,"2 \\"3"]}']
    lines = "".join(f'{{"user_id": "first", "user_id": {value}}}\n' for value in values)
    path = write_landing_file(lake.config, "numbers.jsonl", lines)
    original_conf = spark.conf.getAll
    for ingest in (ingest_review_feed, ingest_clickstream):
        assert read_bronze_rows(lake, ingest(lake, path).table, "user_id") == list(
            zip(values)
        )
    assert spark.conf.getAll == original_conf


def test_undeclared_event_keys_are_preserved_and_profiled(lake):
    lines = [
        '{"event_id": "a", "campaign" : "spring", "client": {"screen": {"width": 9}, "ad": true}}',
        '{"event_id": "b", "Event_Id": 1, "tags": [1], "campaign": null}',
        '{"event_id": "c", "referrer": "looks \\"like\\": {a} key"}',
        '{"event_id": "d"}{"event_id": "on the same line"}',
    ]
    result = ingest_clickstream(
        lake, write_landing_file(lake.config, "events.json", "\n\n".join(lines))
    )
    assert (result.rows, result.quarantined) == (3, 1)
    assert sorted_rows(profile_json_keys(lake.read(BRONZE, result.table))) == [
        ("Event_Id", "number", 1, 1),
        ("campaign", "string", 1, 1),
        ("client.ad", "boolean", 1, 1),
        ("client.screen.width", "number", 1, 1),
        ("event_id", "string", 3, 3),
        ("referrer", "string", 1, 1),
    ]


def test_review_feed_cap_does_not_truncate_source(spark, lake):
    lake = Lakehouse(
        spark, replace(lake.config, reviews=ReviewFeedSource(max_records=3))
    )
    write_landing_file(lake.config, lake.config.reviews.subpath, "{}\n" * 10)
    ingest_review_feed(lake)
    assert review_feed_cap(spark, Shop(lake)).count() == 3
    assert ingest_review_feed(lake).rows == 10


def test_line_numbers_are_sequential_across_files_and_partitions(spark, lake):
    for name, numbers in (("b.txt", range(301, 401)), ("a.txt", range(1, 301))):
        write_landing_file(
            lake.config, f"feed/{name}", "".join(f"{number}\n" for number in numbers)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        lines = sorted_rows(
            read_numbered_lines(spark, lake.config.landing_path("feed"))
        )
    assert lines == [(number, str(number)) for number in range(1, 401)]
