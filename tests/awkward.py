"""A small edge-case dataset of ties, boundary values, nulls and malformed input.

All data is synthetic test data, including the deliberately corrupted messages and files.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import INF, NAN

PLACES = [
    ("Bến Mây", "Nam"),
    ("Bến Mây", "Nam"),
    (" bến  mây", "NAM"),
    ("Bến Mây", "Bắc"),
    ('Đá "Lớn" \\', "Bắc"),
    ("true", ""),
    ("", "Nam"),
    (None, "Nam"),
    ("Nam", None),
    (None, None),
    *[(f"Town {number}", "Tây") for number in range(14)],
]

# Locations cluster around these coordinates: two ordinary points, the antimeridian and a pole.
CENTRES = [(15.0, 105.0), (-0.02, -0.02), (40.0, 179.99), (89.97, 0.0)]

INVALID_TIMESTAMPS = [
    None,
    NAN,
    INF,
    -1.0,
    0.0,
    946684799.5,
    4102444800.0,
    1709483833000.0,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b"{}",
    b"\x80\xc1\xff",
    b'{"city": "A\xff", "timestamp": 1709484100}',
    b'{"city": "A", "timestamp": 1709484100',
    b'{"timestamp": 1709484100, "city": "A',
    b'{"city": "A", "timestamp": 1709484100} and more',
    b'{"city": "A", "timestamp": 1709484100}{"city": "B"}',
    b'[{"city": "A", "timestamp": 1709484100}]',
    b"{'city': 'A', 'timestamp': 1709484100}",
    b'{"city": "A", "Timestamp": 1709484100, "meta": {"timestamp": 1709484100}}',
    b'{"city": "A", "timestamp": "1709484100"}',
    b'{"city": "A", "temperature": "+INF", "wind_speed": "nan", "timestamp": "NaN"}',
    b'{"city": "A", "timestamp": 1709484100}],"x":[1',
    b'{"city": "A", "city": "B", "n": "x", "n": 2.0, "timestamp": 1709484100}',
    b'{"city": true, "province": [1], "wind_speed": {"a": 1}, "timestamp": 1.7094841e9}',
    b'{"city": 7, "humidity": 3000000000, "t\\u00e9": "\\"", "": null, "timestamp": 1709484100}',
]


def _to_epoch_seconds(dt: datetime) -> float:
    return (dt - datetime(1970, 1, 1)).total_seconds()


def _choose_place(rng: Random) -> tuple:
    return PLACES[0] if rng.random() < 0.33 else rng.choice(PLACES)


def _choose_usual_or_rare(
    rng: Random, usual_value: object, *rare_values: object
) -> object:
    return rng.choice(rare_values) if rng.random() < 0.12 else usual_value


def _generate_measures(rng: Random) -> tuple:
    temperature = rng.choice([24.0, 26.99, 27.0, 35.0, round(rng.uniform(18, 38), 2)])
    wind_speeds = [0.0, 6.0, 28.99, 29.0, 41.5]
    return (
        _choose_usual_or_rare(
            rng, temperature, None, NAN, INF, -INF, -999.0, -90.0, 60.0, 60.01, 0.0
        ),
        _choose_usual_or_rare(rng, rng.randint(40, 95), None, 0, 100, 101, -1, 255),
        _choose_usual_or_rare(
            rng, rng.choice(wind_speeds), None, NAN, -1.0, 400.0, 401.0
        ),
    )


def _generate_location_entry(rng: Random, place: tuple) -> dict:
    lat, lng = CENTRES[0] if rng.random() < 0.4 else rng.choice(CENTRES)
    lat = min(lat + rng.randint(-3, 3) * 0.03, 90.0)
    lng = (lng + rng.randint(-3, 3) * (40 if lat > 89 else 0.04) + 180) % 360 - 180
    return {
        "city": place[0],
        "admin_name": place[1],
        "lat": _choose_usual_or_rare(
            rng, f"{lat:.4f}", f" {lat:.4f} ", None, "", "NaN", "15,5", "90.1", "1d"
        ),
        "lng": _choose_usual_or_rare(
            rng, f"{lng:.4f}", "-180", "1.05e2", "n/a", "Infinity", "1e999"
        ),
        "population": _choose_usual_or_rare(
            rng, "1200", " 7 ", "0", "-1", "1.0", None, "9" * 11, "9" * 19
        ),
    }


def _generate_location_files(rng: Random) -> list[tuple]:
    files = []
    for file_id in rng.sample(range(100), 40):
        entries = [
            _generate_location_entry(rng, _choose_place(rng))
            for _ in range(rng.randint(1, 6))
        ]
        entries[0] |= rng.choice(
            [{}, {"lat": 15.5, "population": 900}, {"Lat": "1", "x": []}]
        )
        text = json.dumps(entries, indent=1, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.3:
            invalid_contents = [
                None,
                " ",
                "[]",
                "[1]",
                "[null]",
                "[{}]",
                "{}",
                text[:-1],
                text + "]",
            ]
            text = rng.choice(invalid_contents)
        issued_at = datetime(2024, 3, 1) + timedelta(minutes=40 * rng.randint(0, 5))
        files.append((file_id, rng.randint(1, 3), issued_at, text))
    return files


def _generate_polling_tables(rng: Random) -> dict[str, list]:
    locations_by_feed = {
        feed: rng.choices(range(1, 75), k=size)
        for feed, size in enumerate([0, 1, 4, 6])
    }
    polls = []
    readings = [(999, 1, 20.0, 50.0, 3.0, None)]
    for poll_id in range(120):
        feed = rng.choice([0, 1, 2, 2, 3, 3, 3])
        polled_at = datetime(2024, 3, 10, 2, 28) + timedelta(
            seconds=rng.randint(0, 40) * 7.5
        )
        polled_at = _choose_usual_or_rare(
            rng, polled_at, polled_at, datetime(1969, 12, 31, 23, 59, 59, 5)
        )
        polls.append(
            (poll_id, feed, polled_at, _choose_usual_or_rare(rng, None, "timeout", ""))
        )
        for location_id in _choose_usual_or_rare(
            rng,
            locations_by_feed[feed],
            [],
            locations_by_feed[feed][1:],
            locations_by_feed[feed] + [1],
        ):
            temperature = _choose_usual_or_rare(
                rng, rng.randint(160, 280) / 8, None, NAN, INF, -999.0
            )
            humidity = _choose_usual_or_rare(
                rng, rng.uniform(-3, 99), None, NAN, INF, 3e9, -(2.0**31)
            )
            wind_speed = _choose_usual_or_rare(rng, rng.randint(0, 99) / 8, None, NAN)
            error = _choose_usual_or_rare(rng, None, None, "garbled")
            readings.append(
                (poll_id, location_id, temperature, humidity, wind_speed, error)
            )
    feed_locations = [
        (feed, slot, loc_id)
        for feed in locations_by_feed
        for slot, loc_id in enumerate(locations_by_feed[feed])
    ]
    return {"feed_locations": feed_locations, "polls": polls, "readings": readings}


def _generate_messages(rng: Random) -> list[tuple]:
    def generate_arrival_time() -> datetime:
        return datetime(2024, 3, 3, 16, 40) + timedelta(
            seconds=7.5 * rng.randint(0, 239)
        )

    messages = [(value, generate_arrival_time()) for value in MALFORMED_PAYLOADS]
    messages.append((b"a delivery of nothing but junk", datetime(2024, 3, 3, 16, 31)))
    for _ in range(900):
        appended_at = generate_arrival_time()
        lag_s = rng.choice([0, 0, 0.25, 15, 30, 45, 45, 60, 120, 700, 9000, -15])
        timestamp = _choose_usual_or_rare(
            rng, _to_epoch_seconds(appended_at) - lag_s, 946684800, *INVALID_TIMESTAMPS
        )
        temperature, humidity, wind_speed = _generate_measures(rng)
        fields = dict(
            zip(("city", "province"), _choose_place(rng)), timestamp=timestamp
        )
        fields["temperature"] = _choose_usual_or_rare(
            rng, temperature, "21.5", temperature
        )
        fields |= {
            "humidity": _choose_usual_or_rare(rng, humidity, 70.0, 70.5),
            "wind_speed": wind_speed,
        }
        messages.append((json.dumps(fields).encode(), appended_at))
        if rng.random() < 0.1:
            non_null_fields = {
                name: value for name, value in fields.items() if value is not None
            }
            messages.append(
                (
                    json.dumps(non_null_fields, ensure_ascii=False).encode(),
                    generate_arrival_time(),
                )
            )

    offsets, records = {0: 4090, 1: 2**40, 5: 0}, []
    for value, appended_at in messages:
        partition = rng.choice(list(offsets))
        offsets[partition] += _choose_usual_or_rare(rng, 1, 2, 4096, 10_000)
        records.append(
            (offsets[partition], partition, "weather_data", None, value, appended_at)
        )
    return records


def _generate_observations(rng: Random) -> list[tuple]:
    start = _to_epoch_seconds(datetime(2024, 2, 28, 17))
    rows = []
    for _ in range(5000):
        hour_start = start + 3600 * rng.randint(0, 95)
        timestamp = hour_start + rng.choice([0, 0, 14.999, 15, 599, 3599.5])
        rows.append(
            (
                *_choose_place(rng),
                *_generate_measures(rng),
                _choose_usual_or_rare(rng, timestamp, *INVALID_TIMESTAMPS),
            )
        )
    for step in range(200):
        stuck_temperature = 21.0 + (step // 45) % 2
        rows.append(("Stuck", None, stuck_temperature, 60, 3.0, start + 170.25 * step))
    rows += [
        ("Brief", "Nam", 30.0, 60, 3.0, start + 3600 * hour)
        for hour in (0, 1, 2, 9, 17)
    ]
    return rows + rng.sample(rows, 300)


def _generate_stats(rng: Random, observations: list[tuple]) -> list[tuple]:
    revisions = {}
    for _ in range(1500):
        minutes = rng.choice([0, 30, 60, 90, 120, 720, 750, 5100, 5160])
        seconds = rng.choice([-15, 0, 15, 1785])
        window_start = datetime(2024, 2, 25, 11) + timedelta(
            minutes=minutes, seconds=seconds
        )
        temperature, _, wind_speed = _generate_measures(rng)
        revisions[window_start, *_choose_place(rng), rng.randint(0, 3)] = (
            temperature,
            wind_speed,
        )
    for city, province, temperature, _, wind_speed, timestamp in observations[:300]:
        if timestamp not in INVALID_TIMESTAMPS:
            window_start = datetime(1970, 1, 1, 7) + timedelta(
                seconds=timestamp // 15 * 15
            )
            revisions[window_start, city, province, 9] = (temperature, wind_speed)
    rows = [
        (
            window_start,
            window_start + timedelta(seconds=15),
            city,
            province,
            *averages,
            batch_id,
        )
        for (window_start, city, province, batch_id), averages in revisions.items()
    ]
    return rows + rng.sample(rows, 100)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    listed_places = [
        *PLACES[1:],
        *PLACES[:12],
        ("Brief", "Nam"),
        *[(f"Quiet {n}", "") for n in range(34)],
    ]
    location_ids = rng.sample(range(1, len(listed_places) + 1), len(listed_places))
    observations = _generate_observations(rng)
    return {
        "locations": [
            {"location_id": n, **_generate_location_entry(rng, place)}
            for n, place in zip(location_ids, listed_places)
        ],
        "location_files": _generate_location_files(rng),
        **_generate_polling_tables(rng),
        "weather_messages": _generate_messages(rng),
        "observations": observations,
        "weather_stats": _generate_stats(rng, observations),
    }
