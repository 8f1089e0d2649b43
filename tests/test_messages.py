"""Tests for the message wire format. The malformed messages here are synthetic."""

import json
from datetime import UTC, datetime
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skygauge.operators.locations import explode_entries
from skygauge.operators.messages import (
    get_dead_letters,
    decode,
    encode,
    decode_valid_messages,
)
from skygauge.plans.topic.decoding import profile_fields
from skygauge.plans.topic.recovery import mend, recover_dead_letters
from skygauge.plans.topic.republishing import republish_archive
from skygauge.schemas import MESSAGE_FIELDS, OBSERVATION_COLUMNS
from skygauge.sources.tables import read_table
from tests.comparison import assert_rows_equal, connect, collect_rows
from tests.rows import (
    INF,
    NAN,
    START_S,
    frame,
    message,
    make_observation,
    record,
    write_tables,
)

NULL_OBSERVATION = (None,) * 6

json_like_strings = st.sampled_from(
    ["true", "[1]", '{"city":{', '","temperature":"NaN"']
)
names = st.none() | st.text() | json_like_strings
numbers = st.none() | st.floats()
observations = st.tuples(
    names,
    names,
    numbers,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    numbers,
    numbers,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(observations, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    decoded_df = decode(encode(frame(spark, "observations", rows)))
    assert_rows_equal(decoded_df.select(*OBSERVATION_COLUMNS), rows)


def test_messages_are_plain_json_with_every_field(spark):
    row = make_observation(0, NAN, city="Bến Mây", province=None, wind_speed=-INF)
    (payload,) = encode(frame(spark, "observations", [row])).first()
    fields = json.loads(bytes(payload).decode("utf-8"))
    assert list(fields) == list(MESSAGE_FIELDS)
    assert_rows_equal(
        [tuple(fields.values())],
        [("Bến Mây", None, NAN, 70, -INF, float(row["epoch_s"]))],
    )


def test_decode_nulls_invalid_fields_and_all_fields_of_malformed_messages(spark):
    cases = {
        '{"city": "B\\u1ebfn", "humidity": 70, "extra": {"city": "X"}}': (
            "Bến",
            None,
            None,
            70,
        ),
        '{"city":6,"province":true,"temperature":NaN,"humidity":70.0}': (
            "6",
            None,
            NAN,
            None,
        ),
        '{"city": "true", "province": {}, "temperature": "20.5"}': (
            "true",
            None,
            None,
            None,
        ),
        '{"City": "A", "temperature": 20, "humidity": 2147483648}': (
            None,
            None,
            20.0,
            None,
        ),
        '{"city": "A"} trailing': NULL_OBSERVATION[:4],
        '{"city": "A"}, {"city": "B"}': NULL_OBSERVATION[:4],
        '{"city": "A"}]': NULL_OBSERVATION[:4],
        '{"city": "A", "temperature": 20': NULL_OBSERVATION[:4],
        '[{"city": "A"}]': NULL_OBSERVATION[:4],
    }
    decoded_df = decode(frame(spark, "weather_messages", map(record, cases)))
    expected = [(payload.encode(), *fields) for payload, fields in cases.items()]
    assert_rows_equal(
        decoded_df.select("msg_value", *OBSERVATION_COLUMNS[:4]), expected
    )


@pytest.mark.parametrize("fields", [(), ("province", "wind_speed")])
def test_decoding_field_subset_matches_full_decode(spark, awkward_data, fields):
    records = read_table(spark, awkward_data, "weather_messages")
    projected_df = decode(records, fields)
    assert "city" not in projected_df.columns
    assert_rows_equal(
        projected_df, collect_rows(decode(records).select(*projected_df.columns))
    )


def test_every_record_has_valid_timestamp_or_is_dead_lettered(spark):
    reasons = {
        None: "empty",
        b"": "empty",
        b" ": "unreadable",
        b"\x80\xc1": "unreadable",
        b"null": "unreadable",
        b"{}": "no_time",
        b'{"timestamp": "1704067200"}': "no_time",
        b'{"timestamp": NaN}': "bad_time",
        b'{"timestamp": 1704067200000}': "bad_time",
    }
    records = frame(
        spark, "weather_messages", [*map(record, reasons), message(0, "mistyped")]
    )
    assert_rows_equal(
        get_dead_letters(records).select("msg_value", "reason"), reasons.items()
    )
    assert decode_valid_messages(records).count() == 1


def test_only_dead_letters_with_unambiguous_timestamps_are_repaired(spark):
    recoverable = {
        '[{"city": "A", "timestamp": 1704067200}]': (0, "unwrapped"),
        '{"city": "A", "timestamp": "1704067200.5"}': (0.5, "quoted_stamp"),
        ' [{"city": "A", "timestamp": 1704067201250}] ': (1.25, "milliseconds"),
        '{"city": "A", "timestamp": "2024-01-01T07:00:02+07:00"}': (2, "time_as_text"),
    }
    unrecoverable = [
        None,
        b"\x80\xc1",
        '{"city": "A", "timestamp": "2024-01-01T07:00:02"}',
        '{"city": "A", "timestamp": "2024-02-30T07:00:02Z"}',
        '{"city": "A", "timestamp": 12}',
        '{"city": "A", "timestamp": "1704067200"',
        '[{"timestamp": 1704067200}, {"timestamp": 1704067200}]',
    ]
    records = frame(
        spark,
        "weather_messages",
        [*map(record, [*recoverable, *unrecoverable]), message(0)],
    )
    assert_rows_equal(
        mend(get_dead_letters(records)).select("city", "epoch_s", "repair"),
        [
            ("A", START_S + float(seconds), repair)
            for seconds, repair in recoverable.values()
        ],
    )


def test_recovery_restores_observations_with_misformatted_timestamps(
    spark, sample_data, tmp_path
):
    with connect(sample_data) as connection:
        archive = connection.sql(
            "SELECT * FROM observations USING SAMPLE 400 (reservoir, 1)"
        )
        rows = [row for row in archive.fetchall() if row[-1] and 1e9 < row[-1] < 2e9]
    formatters = [
        repr,
        lambda s: s * 1000,
        lambda s: datetime.fromtimestamp(s, UTC).isoformat(),
    ]
    payloads = [
        json.dumps(dict(zip(MESSAGE_FIELDS, (*values, formatter(epoch_s)))))
        for (*values, epoch_s), formatter in zip(rows, cycle(formatters))
    ]
    data_dir = write_tables(tmp_path, weather_messages=map(record, payloads))
    assert_rows_equal(
        recover_dead_letters(spark, data_dir).select(*OBSERVATION_COLUMNS), rows
    )


def test_field_profile_distinguishes_quoted_from_unquoted_values(spark):
    long_text = json.dumps('a\\"' * 50_000)
    payload = (
        '{"a": 1, "a": "1", "b": NaN, "c": "NaN", "d": 24.0, "e": "{", "f": {"g": 1}, '
        f'"\\u0068": "true", "i": false, "j": null, "k": [], "l": {long_text}}}'
    )
    profile_df = profile_fields(
        frame(spark, "weather_messages", [record(payload), record(payload[:-3])])
    )
    field_types = {
        "b": "fraction",
        "d": "whole",
        "f": "object",
        "i": "boolean",
        "j": "null",
    }
    field_types |= {"k": "array", **dict.fromkeys("acehl", "string")}
    expected = [(name, field_type, 1) for name, field_type in field_types.items()]
    assert_rows_equal(
        profile_df.select("field_name", "value_kind", "n_messages"), expected
    )


def test_republished_messages_match_archive_exactly(spark, any_data, out_dir):
    with connect(any_data) as connection:
        archive = connection.sql("SELECT * FROM observations").fetchall()
    valid_rows = [
        row for row in archive if row[-1] and 946684800 <= row[-1] < 4102444800
    ]

    published = collect_rows(republish_archive(spark, any_data, out_dir))

    assert all(
        topic == "weather_data" and "\n" not in payload
        for topic, payload, *_ in published
    )
    assert sorted(repr(row[2:]) for row in published) == sorted(map(repr, valid_rows))
    assert_rows_equal(
        [tuple(json.loads(row[1]).values()) for row in published], valid_rows
    )
    report = spark.read.parquet(f"{out_dir}/reports").select("n_sent", "n_left_out")
    assert_rows_equal(report, [(len(valid_rows), len(archive) - len(valid_rows))])


def test_json_with_trailing_content_is_rejected(spark):
    valid_json = '{"city":"A","timestamp":1709484000}'
    suffixes = [
        '],"x":[1',
        '],"_end":true} junk',
        '],"_body":[' + valid_json,
        f",{valid_json}]}}",
        ',{"x":"',
    ]
    dead_letters = get_dead_letters(
        frame(
            spark,
            "weather_messages",
            [record(valid_json + suffix) for suffix in suffixes],
        )
    )
    assert_rows_equal(dead_letters.select("reason"), [("unreadable",)] * len(suffixes))

    valid_json = '[{"city":"a","lat":1.50,"population":123}]'
    files = frame(
        spark,
        "file_text string",
        [(valid_json + suffix,) for suffix in ("", '],"x":[1', ",[]]}")],
    )
    expected = [("ok", "a"), ("unreadable", None), ("unreadable", None)]
    assert_rows_equal(explode_entries(files).select("status", "city"), expected)


def test_decode_preserves_names_verbatim(spark):
    numeric_literals = [
        "12345678.5",
        "1.50",
        "-0",
        "1e3",
        "1E+400",
        "NaN",
        "-Infinity",
        "9" * 30,
    ]
    strings = ["[Old] Town", '"NaN"', "1.50", "true", "{\\", '["é", 1]']
    cities = {literal: literal for literal in numeric_literals} | {
        json.dumps(s): s for s in strings
    }
    cities |= dict.fromkeys(["true", "[1]", '{"city": 2}', "null"])
    template = (
        '{{"meta": {{"city": {{"id": 1}}}}, "note": "\\"city\\": 5", "city": {}}}'
    )
    city_by_payload = {
        template.format(literal).encode(): city for literal, city in cities.items()
    }
    decoded_df = decode(frame(spark, "weather_messages", map(record, city_by_payload)))
    assert_rows_equal(decoded_df.select("msg_value", "city"), city_by_payload.items())


def test_quoted_numbers_are_parsed_only_for_nan_and_infinity(spark):
    cases = {
        "NaN": NAN,
        "Infinity": INF,
        "+Infinity": INF,
        "+INF": INF,
        "-Infinity": -INF,
    }
    cases |= {"-INF": -INF, "INF": None, "nan": None, "1.5": None, "": None}
    records = [message(0, text, city=text, epoch_s=text) for text in cases]
    records = frame(spark, "weather_messages", records)
    assert_rows_equal(decode(records).select("city", "temperature"), cases.items())
    assert_rows_equal(
        get_dead_letters(records).groupBy("reason").count(),
        [("bad_time", 6), ("no_time", 4)],
    )
