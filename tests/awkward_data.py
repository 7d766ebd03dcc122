"""Generators for small input tables, far dirtier than real data. Everything is synthetic, including corrupt payloads.

The history spans a time block boundary (19 February) and a daylight-saving gap in the test session's time
zone (9 March). Values are drawn from small sets, so ties are common.
"""

import json
import math
import random
from datetime import datetime, time, timedelta
from itertools import count

from tests.support import make_zip
from wattshed.sources.market import FEED_FIELDS, TEXT_FIELDS
from wattshed.sources.vendor import PINNED_ISSUE_TIMES, POINT_FEEDS

REFERENCE_DATE = datetime(2025, 3, 10)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

# Maps each area to (hours of history, fraction of rows missing).
AREA_SPECS = {
    1: (2300, 0.01),
    2: (600, 0.0),
    3: (600, 0.3),
    -4: (420, 0.02),
    5: (30, 0.1),
    6: (1, 0.0),
    2**40: (500, 0.9),
}
CONSTANT_VALUE_AREA = -4
MALFORMED_NUMBERS = [
    None,
    "12",
    "-",
    "NaN",
    "",
    True,
    [1],
    {"a": 1},
    "1e3",
    " 5",
    "7\n",
]
MALFORMED_ENTRIES = [None, 3, "text", [], [{"date": "2025-03-09T00:00:00"}], {}]
MALFORMED_BODIES = [
    None,
    "",
    "<html></html>",
    "[]",
    "null",
    '"items"',
    "{}",
    '{"items":{},"data":3}',
    "{'items':[]}",
]


def _with_duplicates(rng, rows):
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _inject_anomaly(rng, value, anomalies, anomaly_rate=0.05):
    return rng.choice(anomalies) if rng.random() < anomaly_rate else value


def _random_market_timestamp(rng, ts):
    text = ts.isoformat()
    malformed = [
        None,
        "",
        text[:16],
        f"{text}.000",
        f"{text}\n",
        f" {text}",
        text.replace("T", " "),
        f"{text}+03",
    ]
    out_of_range = ["2025-02-30T00:00:00", "2025-03-09T24:00:00"]
    return _inject_anomaly(
        rng, text + rng.choice(["", "Z", "+03:00", "-11:30"]), malformed + out_of_range
    )


def _random_response_body(rng, field, entries, anomaly_rate):
    entries = [
        _inject_anomaly(rng, entry, MALFORMED_ENTRIES, anomaly_rate)
        for entry in entries
    ]
    body = json.dumps({field: entries})
    return _inject_anomaly(
        rng,
        f" {body}\n",
        [
            *MALFORMED_BODIES,
            body[:-2],
            f"{body} x",
            body * 2,
            f"{body},1",
            f'{{"{field}":[]}}',
        ],
        anomaly_rate,
    )


def _random_hours(rng, start, n_hours):
    return [
        start + step * HOUR
        for step in range(n_hours)
        for _ in range(_inject_anomaly(rng, 1, [0, 2, 2, 3], 0.1))
    ]


def _random_market_item(rng, feed, ts):
    item = {"date": _random_market_timestamp(rng, ts)}
    for field in FEED_FIELDS.get(feed, ["net"]):
        value = (
            f"{ts:%H:%M}"
            if field in TEXT_FIELDS
            else rng.choice([0, 0, 250, -12.5, 0.1, 1e3])
        )
        item[_inject_anomaly(rng, field, [field.upper(), "note: ü"])] = _inject_anomaly(
            rng, value, [*MALFORMED_NUMBERS, 7]
        )
    return dict(rng.sample(sorted(item.items()), len(item)))


def _random_vendor_payload(rng, start, n_hours, fields, anomaly_rate):
    records = []
    for ts in _random_hours(rng, start, n_hours):
        text = f"{ts:%Y-%m-%d %H:%M}"
        record = {
            "From yyyy-mm-dd hh:mm": _inject_anomaly(
                rng, text, [None, f"{text}:00", "2025-02-30 01:00", "2025-3-9 1:00"]
            )
        }
        record |= {
            "To yyyy-mm-dd hh:mm": text,
            rng.choice(["A RUN", "UTC offset to", "perc 1:0", "RUN", "Total"]): "3",
        }
        for field in fields:
            record[field] = _inject_anomaly(
                rng,
                rng.choice([100, "250", "-3", "400.0", 5e2]),
                [*MALFORMED_NUMBERS, 2.5, "0.25"],
                anomaly_rate,
            )
        records.append(record)
    return _random_response_body(rng, "data", records, 0.03)


def _generate_vendor_responses(rng, ids, runs):
    for run_id, area, job, _ in runs:
        for feed in (
            [*POINT_FEEDS, "wind", *["price_band"] * 3, "Other feed"]
            if job == "latest_forecast"
            else []
        ):
            fetched_at = (
                REFERENCE_DATE
                - rng.choice([2, 3]) * DAY
                + rng.choice([7.99, 8, 8, 11.99, 12, 14.99, 15]) * HOUR
            )
            fields = (
                ["Bottom", "Average", "Top"] if feed == "price_band" else ["forecast"]
            )
            body = _random_vendor_payload(
                rng,
                REFERENCE_DATE - 30 * HOUR,
                rng.choice([8, 60]),
                fields,
                0.1 if "price" in feed else 0.002,
            )
            yield next(ids), run_id, area, feed, fetched_at, body


def _generate_archives(rng, ids):
    for area in list(AREA_SPECS)[:4]:
        for ensemble in ["ens", "ens", "ensext", "ensext", "other"]:
            code, suffixes = rng.choice(["21", "a.b+"]), count()
            names = [
                f"{code}_{REFERENCE_DATE - n * DAY:%Y%m%d}{hour}00.json"
                for n in (3, 4, 10)
                for hour in ("00", "12")
            ]
            names += [f"{name}.{next(suffixes)}" for name in rng.sample(names, 3)] + [
                f"{name}.post" for name in names[:2]
            ]
            names += [
                "readme.txt",
                f"x{names[0]}",
                f"{code}_202502301200.json",
                f"{code}_202503090200.json",
            ]
            members = [
                (
                    name,
                    _inject_anomaly(
                        rng,
                        _random_vendor_payload(
                            rng,
                            REFERENCE_DATE - 5 * DAY,
                            130,
                            ["Bottom", "Average", "Top"],
                            0.05,
                        )
                        or "",
                        [b'{"data":["\xff"]}'],
                    ),
                )
                for name in rng.sample(names, len(names) - 2)
            ]
            zip_bytes = make_zip(members)
            zip_bytes = _inject_anomaly(
                rng, zip_bytes, [b"", b"not a zip", zip_bytes[:500], make_zip([])], 0.25
            )
            yield next(
                ids
            ), area, ensemble, code, "2025-03", REFERENCE_DATE - rng.randrange(
                2
            ) * DAY, zip_bytes


def _generate_hourly_rows(rng, feeds):
    for area, (n_hours, missing_rate) in AREA_SPECS.items():
        for feed in feeds:
            level = 0.0
            for step in range(n_hours):
                ts = REFERENCE_DATE + (step + 12 - n_hours) * HOUR
                level = 0.9 * level + rng.gauss(0, 40)
                value = (
                    50.0
                    if area == CONSTANT_VALUE_AREA
                    else round(level, -1)
                    + (0 if feed == "net" else 300.5 + 5 * ts.hour)
                )
                if rng.random() >= missing_rate:
                    yield area, feed, ts, _inject_anomaly(
                        rng, value + 0.0, [None, None, 0.0], missing_rate / 3
                    )


def _generate_vintages(rng):
    for area in list(AREA_SPECS)[:5]:
        for feed, pinned_time in {**PINNED_ISSUE_TIMES, "Demand": time(11, 15)}.items():
            days = [
                datetime.combine(REFERENCE_DATE - n * DAY, pinned_time)
                for n in rng.sample(range(6), rng.randrange(6))
            ]
            offset_minutes = [0, 0, 0, 0, -30, 30, 0.5, 45, -720, 720]
            for issued_at in sorted(
                {
                    day + timedelta(minutes=rng.choice(offset_minutes))
                    for day in days * 2
                }
            ):
                start = (
                    issued_at.replace(minute=0, second=0) - rng.choice([0, 14]) * HOUR
                )
                for ts in sorted(
                    set(_random_hours(rng, start, rng.choice([1, 54, 54])))
                ):
                    forecast = (
                        7.0 if area == CONSTANT_VALUE_AREA else rng.randrange(8) * 70.0
                    )
                    yield area, feed, issued_at, ts, _inject_anomaly(
                        rng, forecast, [None, -5.0]
                    )


def _generate_outage_notices(rng):
    for area in list(AREA_SPECS)[:5]:
        for _ in range(150):
            start = (
                REFERENCE_DATE
                - rng.randrange(60) * 6 * HOUR
                + rng.choice([0, 0, 2.5]) * HOUR
            )
            end = (
                start
                + _inject_anomaly(
                    rng, rng.choice([0.25, 6, 6, 12, 30]), [-30, -1, 0, 200, 9000], 0.08
                )
                * HOUR
            )
            unit = rng.choice(
                [None, "", "A", "a", "A ", "B:1", "Ü", "￮", "\U0001f50c", "C", "D", "E"]
            )
            capacities = [
                _inject_anomaly(rng, rng.choice(mw), [None])
                for mw in ([100.0, 100.5], [0.0, 40.25, 120.0])
            ]
            for _ in range(rng.randrange(1, 4)):
                timestamps = _random_market_timestamp(
                    rng, start
                ), _random_market_timestamp(rng, end)
                fetched_at = REFERENCE_DATE - rng.choice([0, 1, 2, 7, 8, 20]) * DAY
                yield area, fetched_at, rng.choice([None, "Owner"]), rng.choice(
                    "PQ"
                ), unit, *timestamps, *capacities, "why\n"


def _generate_curve_points(rng):
    for area in AREA_SPECS:
        for ts in [
            REFERENCE_DATE - days * DAY + hour * HOUR
            for days in (0, 1, 13, 14, 15, 16, 30)
            for hour in (2, 9, 10, 18)
        ]:
            for _ in range(rng.randrange(14)):
                point = (
                    rng.choice([-10, 0, 250, 250, 777.5, 3000, 3400]),
                    rng.randrange(6) * 100,
                    rng.randrange(9) * 100,
                )
                yield area, ts, *[
                    _inject_anomaly(rng, float(value), [None]) for value in point
                ]


def _generate_weather_blocks(rng, ids, runs):
    readings = [
        0.0,
        0.04,
        0.15,
        0.25,
        0.35,
        2.0,
        2.5,
        -0.04,
        -7.75,
        7.0,
        21.349,
        math.nan,
        None,
    ]
    for run_id, area, job, started_at in runs:
        for site in rng.choices(range(9), k=12) if job == "weather" else []:
            start_epoch = int(
                (
                    REFERENCE_DATE - rng.choice([2, 3]) * DAY - datetime(1970, 1, 1)
                ).total_seconds()
            )
            step, n = rng.choice([3600, 3600, 3600, 10800]), rng.choice([0, 30, 50])
            series = [
                _inject_anomaly(
                    rng,
                    rng.choices(readings, k=n),
                    [None, [1.0], [1.0] * (n + 1)],
                    0.02,
                )
                for _ in range(6)
            ]
            time_grid = (
                start_epoch,
                start_epoch + n * step - rng.choice([0, 1]),
                _inject_anomaly(rng, step, [0, -3600]),
            )
            yield next(ids), run_id, area, site, started_at + rng.choice(
                [0, 1]
            ) * HOUR, *time_grid, *series


def _generate_sites(rng):
    for area in list(AREA_SPECS)[1:]:
        for site in rng.sample(range(1, 8), 5):
            coordinates = [
                _inject_anomaly(rng, rng.choice([39.5, 41.0]), [None], 0.2)
                for _ in range(2)
            ]
            yield area, site, rng.choice([None, "North", "Süd"]), *coordinates


def _generate_model_weights(rng):
    shapes = {
        "state": (4, 30),
        "ahead": (3, 26),
        **{f"head_{horizon}": (11, 8) for horizon in range(1, 6)},
    }
    for name, (n_rows, n_cols) in shapes.items():
        yield name, n_rows, n_cols, [rng.gauss(0, 0.3) for _ in range(n_rows * n_cols)]
