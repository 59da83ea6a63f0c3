"""Synthetic feeds with exaggerated rates of timestamp ties, outages, duplicates and revisions."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from barloom.functions.time import utc
from tests.builders import MALFORMED_BODIES, make_broker_entry, delivered, push_body

# The feeds cross a month boundary, so they span two partitions of every table.
ORIGIN = utc("2026-05-31 22:00")


def moment(minutes: float):
    return ORIGIN + timedelta(minutes=minutes)


def simulate_arrivals(
    rng: random.Random, payloads: list[tuple], received_at: int
) -> list[tuple]:
    """Assign random IDs to payloads, duplicate three rows, and sort by arrival time, then ID."""
    ids = rng.sample(range(len(payloads)), len(payloads))
    rows = [
        (payload_id, *payload)
        for payload_id, payload in zip(ids, payloads, strict=True)
    ]
    rows += rng.sample(rows, 3)
    return sorted(rows, key=lambda row: (row[received_at], row[0]))


def _make_candle(rng: random.Random, symbol: str, minute: int) -> tuple:
    price = 100 + rng.randrange(100) / 10
    close = None if rng.random() < 0.005 else price + 0.5
    return (
        symbol,
        moment(minute),
        price,
        price + 1,
        price - 1,
        close,
        float(rng.randrange(1, 9)),
    )


def make_exchange_history() -> list[tuple]:
    rng = random.Random(1)
    keys = [
        (s, m) for s in ("BUSY", "LATE") for m in range(-130, 240) if rng.random() < 0.9
    ]
    keys += [("BUSY", -500_000), ("SILENT", 3)]
    return [delivered(_make_candle(rng, *key)) for key in keys]


def make_push_messages() -> list[tuple]:
    rng = random.Random(2)
    messages = [(moment(20 * i), body) for i, body in enumerate(MALFORMED_BODIES)]
    for symbol, start in (("BUSY", 2), ("NEW", 0), ("LATE", 134)):
        for minute in range(start, 240):
            if 60 <= minute < 83 or rng.random() < 0.15:
                continue
            for _ in range(rng.choice([1, 1, 1, 2])):
                received_at = moment(
                    minute + rng.choice([0.99, 1, 1, 1, 1.01, 1.01, 2, 9])
                )
                messages.append(
                    (received_at, push_body(_make_candle(rng, symbol, minute)))
                )
    return simulate_arrivals(rng, messages, received_at=1)


def make_stored_quotes() -> list[tuple]:
    rng = random.Random(3)
    keys = [("OLD", minute) for minute in [*range(-4_000, 0, 50), 130, 250]] + [
        ("UNPOLLED", 0)
    ]
    candles = (_make_candle(rng, *key) for key in keys)
    return [
        (symbol, "datafeed", *rest, 0.0, 0.0, moment(-1)) for symbol, *rest in candles
    ]


def make_broker_pages() -> list[tuple]:
    rng = random.Random(4)
    pages = [
        ("broker", "OLD", moment(i - 3), body)
        for i, body in enumerate(MALFORMED_BODIES)
    ]
    for code, start in (("OLD", 5), ("NEW", 200)):
        partial_bar_body = json.dumps(
            {"prices": [make_broker_entry(moment(start - 2), 1.0)]}
        )
        pages.append(("broker", code, moment(start - 1.5), partial_bar_body))
        later_polls = [
            m
            for m in range(start + 15, 900, 20)
            for _ in range(rng.choice([0, 1, 1, 2]))
        ]
        for minute in [
            start,
            start + 0.2,
            start + 0.9,
            *(m for m in later_polls if not 400 < m < 560),
        ]:
            n_entries = rng.choice([0, 1, 2, 4]) if minute in later_polls else 9
            entries = [
                make_broker_entry(
                    moment(int(minute) - age), 100 + rng.randrange(100) / 10
                )
                for age in rng.sample(range(130), n_entries)
            ]
            pages.append(
                ("broker", code, moment(minute), json.dumps({"prices": entries}))
            )
    return simulate_arrivals(rng, pages, received_at=3)


def gas_snapshots() -> list[tuple]:
    rng = random.Random(5)
    snapshots = [
        ("MAIN", moment(60 * i), body) for i, body in enumerate(MALFORMED_BODIES)
    ]
    for network in ("MAIN", "SIDE"):
        for minute in (m for m in range(-120, 900, 15) if not 300 < m < 450):
            for _ in range(rng.choice([0, 1, 1, 2])):
                ts = moment(minute + rng.choice([0, 0, -15, -15, -60, -200, 75]))
                speeds = [{"maxFeePerGas": rng.randrange(1, 99)}] * (rng.random() < 0.9)
                body = json.dumps({"timestamp": ts.isoformat(), "speeds": speeds})
                snapshots.append((network, moment(minute), body))
    return simulate_arrivals(rng, snapshots, received_at=2)


def make_overlay_responses() -> list[tuple]:
    rng = random.Random(6)
    responses = [
        ("macro", "TERMSPREAD", moment(i), body)
        for i, body in enumerate(MALFORMED_BODIES)
    ]
    for poll in range(24):
        days = [
            str(ORIGIN.date() + timedelta(poll - rng.randrange(22, 29)))
            for _ in range(3)
        ]
        observations = [
            {"date": day, "value": rng.choice([".", str(poll)])} for day in days
        ]
        daily = {"time": days, "precipitation_sum": [poll, None, poll + 0.5]}
        symbol = rng.choice(["TERMSPREAD", "OTHER"])
        received_at = moment(poll // 2)
        responses.append(
            ("macro", symbol, received_at, json.dumps({"observations": observations}))
        )
        responses.append(("weather", symbol, received_at, json.dumps({"daily": daily})))
    return simulate_arrivals(rng, responses, received_at=3)
