"""Edge-case input tables. All rows, including the corrupted text, are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import cache
from itertools import count
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quotemill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_INVALID_PRICES = (None, nan, inf, -inf)
SPECIAL_CHARS_SYMBOL = ' a,"b"\\\r\n#é '


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table with its declared schema, filling missing columns with null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write each table to ``data_dir`` as a Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables_by_name.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_bars(series: dict[str, list], start: date = date(2020, 1, 1)) -> pa.Table:
    """Build daily bars on consecutive days from each symbol's closing prices."""
    bar_ids = count()
    rows = [
        {
            "bar_id": next(bar_ids),
            "symbol": symbol,
            "trade_date": start + timedelta(day_offset),
            "close_px": close,
            "received_at": datetime.combine(start, datetime.min.time())
            + timedelta(day_offset + 1),
        }
        for symbol, closes in series.items()
        for day_offset, close in enumerate(closes)
    ]
    return table("daily_bars", rows)


def generate_random_walk(
    rng: random.Random, length: int, price: float = 10.0, autocorrelation: float = 0.3
) -> list:
    """Generate prices whose returns follow an AR(1) process with the given ``autocorrelation``."""
    prices, step_return = [], 0.0
    for _ in range(length):
        step_return = autocorrelation * step_return + rng.gauss(0, 0.01)
        price *= 1 + step_return
        prices.append(price)
    return prices


@cache
def tables() -> dict[str, pa.Table]:
    """Generate all input tables, keyed by name."""
    rng = random.Random(7)
    bars = _generate_bars(rng)
    rows_by_table = {
        "daily_bars": bars,
        "ticks": _generate_ticks(rng),
        "bar_corrections": _generate_corrections(rng, bars),
        "forecast_log": _generate_forecasts(rng, bars),
        "day_tags": _generate_day_tags(rng, bars),
    }
    for rows in rows_by_table.values():
        rows += rng.sample(rows, len(rows) // 20) + rows[:1] * 50
        rng.shuffle(rows)
    rows_by_table |= {"price_files": _files(), "price_requests": _make_requests()}
    return {name: table(name, rows_by_table[name]) for name in rows_by_table} | {
        "quote_panels": _make_panels()
    }


def _inject_gaps(rng: random.Random, prices: list, gap_rate: float) -> list:
    return [
        rng.choice(_INVALID_PRICES) if rng.random() < gap_rate else price
        for price in prices
    ]


def _generate_bars(rng: random.Random) -> list[dict]:
    series = {
        "LONG": (
            date(2021, 6, 1),
            _inject_gaps(rng, generate_random_walk(rng, 1_100), 0.03),
        ),
        "EARLY": (
            date(2014, 12, 20),
            generate_random_walk(rng, 8)
            + [None] * 12
            + generate_random_walk(rng, 300, 0.001),
        ),
        "ZEROS": (
            date(2022, 3, 1),
            generate_random_walk(rng, 240)
            + [0.0] * 3
            + generate_random_walk(rng, 60)
            + [0.0, -2.0],
        ),
        "NEGATIVE": (date(2022, 3, 1), generate_random_walk(rng, 330, -5.0)),
        "PEGGED": (
            date(2022, 1, 1),
            generate_random_walk(rng, 230)
            + [10.1] * 220
            + generate_random_walk(rng, 40),
        ),
        "SPIKED": (
            date(2022, 1, 1),
            generate_random_walk(rng, 230) + [1e7] + generate_random_walk(rng, 260),
        ),
        "FLAT": (date(2023, 1, 1), [0.1] * 260),
        "NO_CLOSE": (date(2023, 1, 1), [None, nan, inf] * 5),
        "TOO_OLD": (date(1960, 1, 1), generate_random_walk(rng, 230)),
        "SINGLE": (date(2023, 1, 1), [1.0]),
        "long": (date(2022, 6, 1), generate_random_walk(rng, 300, 5_000.0)),
        SPECIAL_CHARS_SYMBOL: (date(2022, 6, 1), generate_random_walk(rng, 280)),
        "": (date(2022, 6, 1), generate_random_walk(rng, 250)),
    }
    for length in (200, 201, 213, 214, 215, 216, 218):
        series[f"ROWS_{length}"] = (date(2022, 6, 1), generate_random_walk(rng, length))
    rows, bar_ids = [], count(2**40)
    for symbol, (day, closes) in series.items():
        for close in closes:
            superseded_closes = [rng.choice((1.0, None))] if rng.random() < 0.05 else []
            for close_version in (*superseded_closes, close):
                delay = 1 if rng.random() < 0.95 else rng.randrange(400)
                rows.append(
                    {
                        "bar_id": next(bar_ids),
                        "symbol": symbol,
                        "trade_date": day,
                        "open_px": rng.choice((1.0, 0.0, None)),
                        "high_px": rng.choice((2.0, nan)),
                        "close_px": close_version,
                        "volume": rng.choice((0, 7, None, -(2**63))),
                        "received_at": datetime(day.year, day.month, day.day)
                        + timedelta(delay),
                    }
                )
            day += timedelta(rng.choice((1, 1, 1, 1, 1, 3)))
    return rows


def _generate_ticks(rng: random.Random) -> list[dict]:
    outage = [None] * 250
    series = {
        "LONG": _inject_gaps(
            rng,
            [nan] * 90
            + generate_random_walk(rng, 900)
            + outage
            + generate_random_walk(rng, 1_500),
            0.03,
        ),
        "PEGGED": generate_random_walk(rng, 50)
        + [0.3] * 400
        + generate_random_walk(rng, 100),
        "ZEROS": generate_random_walk(rng, 500)
        + [0.0] * 30
        + generate_random_walk(rng, 40)
        + [0.0] * 9
        + [-1.0] * 9,
        "BURST": generate_random_walk(rng, 500),
        "NO_CLOSE": [None, inf] * 60,
        "SINGLE": [2.0],
        SPECIAL_CHARS_SYMBOL: generate_random_walk(rng, 15),
    }
    tick_ids = rng.sample(range(-(2**40), 2**40), sum(map(len, series.values())))
    delays = [0.2] * 20 + [-1, 300, 599, 600, 600.000001, 90_000]
    rows = []
    for symbol, prices in series.items():
        # Start shortly before the test time zone's half-hour daylight saving gap.
        event_time = datetime(2024, 10, 5, 23, 50)
        for price in prices:
            event_time += timedelta(
                seconds=0 if symbol == "BURST" else rng.choice((0, 0, 15, 60, 150))
            )
            rows.append(
                {
                    "tick_id": tick_ids.pop(),
                    "symbol": symbol,
                    "ts": None if rng.random() < 0.01 else event_time,
                    "price": price,
                    "received_at": event_time + timedelta(seconds=rng.choice(delays)),
                }
            )
    # End the feed with on-time ticks for an existing and a new symbol so that some remain pending.
    for i, price in enumerate(generate_random_walk(rng, 240)):
        event_time = datetime(2024, 10, 20) + timedelta(seconds=5 * i)
        symbol = "NEWCOMER" if i > 180 else "LONG"
        tick = {"tick_id": 2**41 + i, "symbol": symbol, "price": price}
        rows.append(tick | {"ts": event_time, "received_at": event_time})
    return rows


def _sample_nearby_day(rng: random.Random, bars: list[dict]) -> dict:
    """Return a random bar's symbol, trade date and arrival time.

    The date is sometimes shifted forward by a day, and the symbol is occasionally unknown.
    """
    bar = rng.choice(bars)
    return {
        "symbol": bar["symbol"] if rng.random() < 0.98 else "UNKNOWN",
        "trade_date": bar["trade_date"] + timedelta(rng.choice((0, 0, 0, 1))),
        "received_at": bar["received_at"],
    }


def _generate_corrections(rng: random.Random, bars: list[dict]) -> list[dict]:
    eligible_bars = [bar for bar in bars if bar["symbol"] not in ("long", "SPIKED")]
    symbol_days = [_sample_nearby_day(rng, eligible_bars) for _ in range(120)]
    symbol_days.append(symbol_days[0] | {"trade_date": None})
    return [
        rng.choice(symbol_days)
        | {
            "correction_id": correction_id,
            "change_kind": rng.choice(("upsert", "upsert", "delete", "UPSERT", None)),
            "close_px": rng.choice((rng.uniform(5, 15), 0.0, None, nan)),
            "reason": rng.choice((None, 'said "typo",\nsee über')),
        }
        for correction_id in range(-100, 200)
    ]


def _generate_forecasts(rng: random.Random, bars: list[dict]) -> list[dict]:
    symbol_days = [_sample_nearby_day(rng, bars) for _ in range(500)]
    rows = [
        rng.choice(symbol_days)
        | {
            "forecast_id": forecast_id,
            "model_name": rng.choice(("alpha", "Alpha", "ω")),
            "predicted_class": rng.choice((0, 1, 1, None, -1, 2)),
            "predicted_close": rng.choice((rng.uniform(5, 15), None, inf)),
            "predicted_change": rng.choice((rng.gauss(0, 1), 0.0, nan)),
        }
        for forecast_id in range(2_000)
    ]
    tied_forecasts = [
        {
            "symbol": "FLAT",
            "trade_date": date(2023, 1, 1),
            "received_at": datetime(2023, 1, 1),
        }
        | {
            "forecast_id": forecast_id,
            "model_name": name,
            "predicted_class": 0,
            "predicted_close": 1.0,
        }
        for forecast_id, name in ((5_000, "twin_b"), (5_001, "twin_a"))
    ]
    return [row for row in rows if row["symbol"] != "FLAT"] + tied_forecasts


def _generate_day_tags(rng: random.Random, bars: list[dict]) -> list[dict]:
    # The last tag group sorts differently by code point than by UTF-16 code unit.
    tag_groups = [
        ["A", "A B", "a"],
        ["A", "Price=UP", "é", "é"],
        ["～", "\U0001f600", "~"],
    ]
    noise_tags = [None, "", "x|y", "A", " A"]
    all_tags = [tag for group in tag_groups for tag in group] + [
        f"rare{n}" for n in range(300)
    ]

    def sample_tags() -> list | None:
        if rng.random() < 0.1:
            return rng.choice((None, [], noise_tags[:3], None, [], all_tags))
        correlated_tags = [tag for tag in rng.choice(tag_groups) if rng.random() < 0.8]
        return (
            correlated_tags + rng.sample(noise_tags, 2) + [f"rare{rng.randrange(300)}"]
        )

    symbol_days = [_sample_nearby_day(rng, bars) for _ in range(900)]
    return [
        rng.choice(symbol_days) | {"basket_id": n, "tag_list": sample_tags()}
        for n in range(1_000)
    ]


def _files() -> list[dict]:
    prices = [
        "3.",
        ".5",
        "+1E3",
        "-2e-400",
        "1e400",
        "",
        "null",
        "NaN",
        "nan",
        "inf",
        "N/A",
        ".",
    ]
    prices += ["1d", "0x1p3", "1_0", "١", "\t1", " 7 \r", "1 "]
    dates = [
        "2023-02-29",
        "2024-02-29",
        "2024-1-05",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
    ]
    dates += [
        "20240105",
        "2024-01-05T00",
        "２０２４-01-05",
        "",
        " 2024-01-05 ",
        "2024-01-05\u0085",
    ]
    file_contents = [
        None,
        "",
        "\n\n",
        "Service busy\nTry again",
        "Date;Close\n2024-01-02;1.5",
        "Date,Close",
        "Close,Open\n2024-01-02,1",
        "﻿Date, Close ,Close\r\n2024-01-02,1,2\r\n \r\n2024-01-02,3,4\r\nDate,Close\r\n,,\r\n",
        "Price,Close\n Ticker\r,X\nDate,\n2024-01-02,1,5\n2024-01-03\nPrice,Close\n2024-01-04,2",
        "Date,Open,Close\n" + "\n".join(f"2024-01-02,0,{price}" for price in prices),
        "Date,Close\n" + "".join(f"{day},1\n" for day in dates),
    ]
    metadata = {"symbol": "LONG", "received_at": datetime(2024, 1, 1)}
    return [
        metadata | {"file_id": n, "file_text": text}
        for n, text in enumerate(file_contents)
    ]


def _make_requests() -> list[dict]:
    symbols = ["LONG", " long  ", "\tLONG", "early", "too_old", "UNKNOWN", "  ", None]
    bounds = [None, date.min, date(2022, 12, 31), date(2023, 1, 1), date.max]
    requests = [
        (symbol, start, end) for symbol in symbols for start in bounds for end in bounds
    ]
    return [
        {"request_id": n, "symbol": symbol, "start_date": start, "end_date": end}
        for n, (symbol, start, end) in enumerate(requests)
    ]


def _make_panels() -> pa.Table:
    price_struct = pa.struct([("aaa", pa.float64()), ("b.b", pa.float64())])
    return pa.table(
        {
            "download_id": [1, 1, 1, 2],
            "trade_date": [
                date(2024, 1, 2),
                date(2024, 1, 2),
                date(2024, 1, 3),
                date(2024, 1, 2),
            ],
            "close_px": pa.array(
                [(1.0, nan), (1.0, nan), None, (0.0, 2.0)], price_struct
            ),
            "open_px": pa.array(
                [(None, 3.0), (None, 3.0), None, (-inf, 4.0)], price_struct
            ),
        }
    )
