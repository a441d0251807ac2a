"""Generate a small synthetic shop dataset of edge cases and invalid records.

Values are sampled from short lists, so ties, duplicates and hot keys are common. Timestamps fall
on the boundaries of the jobs' time windows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    make_csv_file_row,
    make_csv_line,
    csv_text,
    session,
    write_shop_tables,
)
from tillflow.schemas import EVENT_FIELDS, EVENT_TYPES, FEED_HEADER

# DST starts on this day in the test session's time zone: clocks skip from 02:00 to 03:00.
_START = datetime(2026, 3, 8)

_MICROSECOND = timedelta(microseconds=1)
_USERS = ["guest"] * 4 + [
    "Guest",
    "ann",
    "ann ",
    " ",
    "ßø",
    "\U0001f6d2" * 50,
    "～",
    "b,c",
    'q"t',
]
_TYPES = [*EVENT_TYPES * 3, "view", "Purchase", "purchase ", "ping"]
_PRODUCTS = ["Atlas_0"] * 4 + [
    "Atlas_1",
    "Atlas_01",
    "Desk_Fan_1",
    "Zoë_9",
    "Bundle, two",
]
_CATEGORIES = ["Books"] * 5 + ["Home", "Home ", "home"]
_SESSIONS = [session(0)] * 4 + [session(n) for n in range(1, 7)] + [None]
_AMOUNTS = [
    None,
    *map(Decimal, ("0.00", "-5.25", "12.50", "12.50", "25.00", "99999999.99")),
]
_NUMBERS = [12.5] * 20 + [
    None,
    0.0,
    -0.0,
    1.005,
    -2.675,
    99999999.994,
    99999999.995,
    1e300,
    float("nan"),
]
_INVALID_TIMESTAMPS = [
    "pending",
    "",
    "10:15:00",
    "28/11/2025 10:15",
    "2026-02-30T10:00:00",
    "2026-03-08T24:00:00",
]


def write_edge_case_shop(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    raw_events = _make_raw_events(rng)
    stored_events = _make_stored_events(rng)
    # Simulate redelivery of events that were already loaded.
    raw_events += [
        {**_to_raw_event(event), "file_id": 99, "line_no": n, "landed_at": _START}
        for n, event in enumerate(stored_events[:20])
    ]
    return write_shop_tables(
        output_dir,
        raw_events=raw_events,
        csv_files=_files(rng),
        stored_events=stored_events,
        stored_purchases=_make_stored_purchases(rng, stored_events),
        stats_log=_make_stats_log(rng, stored_events),
        user_summary=_make_user_summary(rng),
        ingest_audit=_make_ingest_audit(rng),
        product_families=[
            {"id_prefix": "Atlas", "product_category": "Books", "product_count": 3},
            {"id_prefix": "Desk_Fan", "product_category": "Home", "product_count": 2},
            {"id_prefix": 'Tray, 12"', "product_category": "Home ", "product_count": 1},
            {"id_prefix": "Canoe", "product_category": "Sports", "product_count": 0},
            {"id_prefix": "Kite", "product_category": "Sports", "product_count": -2},
        ],
    )


def _random_timestamp(rng: random.Random, day_offsets: tuple[int, ...]) -> datetime:
    minute_aligned_offset = timedelta(
        days=rng.choice(day_offsets),
        hours=rng.choice((2, 2, 3, 23)),
        minutes=rng.choice((0, 10, 30, 59)),
    )
    return _START + minute_aligned_offset + rng.choice((-1, 0, 0, 1)) * _MICROSECOND


def _event(rng: random.Random, day_offsets: tuple[int, ...]) -> dict:
    return {
        "user_id": rng.choice(_USERS),
        "event_type": rng.choice(_TYPES),
        "product_id": rng.choice(_PRODUCTS),
        "product_category": rng.choice(_CATEGORIES),
        "product_price": rng.choice(_AMOUNTS),
        "quantity": rng.choice((None, -1, 0, 1, 1, 2, 3, 1_000_000)),
        "timestamp": _random_timestamp(rng, day_offsets),
        "session_id": rng.choice(_SESSIONS),
        "device": rng.choice(("mobile", "kiosk, in store", "", None)),
        "country": rng.choice(("NA", "DE", None)),
        "total_amount": rng.choice(_AMOUNTS),
    }


def _to_raw_event(event: dict) -> dict:
    amounts = {
        n: event[n] if event[n] is None else float(event[n])
        for n in ("product_price", "total_amount")
    }
    return {
        **{name: event[name] for name in EVENT_FIELDS},
        **amounts,
        "timestamp": str(event["timestamp"]),
    }


def _make_dirty_event(rng: random.Random, day: int) -> dict:
    event = _event(rng, (day, day, max(day - 1, 0), 0))
    ts = event["timestamp"]
    timestamp_variants = [
        ts.isoformat(),
        f" {ts} ",
        f"{ts}Z",
        f"{ts + timedelta(hours=5.5)}+05:30",
    ]
    event.update(
        timestamp=rng.choice(
            timestamp_variants * 3 + [str(ts.date()), ts.isoformat(timespec="minutes")]
        ),
        product_price=rng.choice(_NUMBERS),
        total_amount=rng.choice(_NUMBERS),
    )
    corruptions = [
        {rng.choice(EVENT_FIELDS): None},
        {"timestamp": rng.choice(_INVALID_TIMESTAMPS)},
        {
            "session_id": rng.choice(
                ("not-a-uuid", session(0).upper(), session(0) + " ")
            )
        },
        {
            rng.choice(
                ("user_id", "event_type", "product_category", "device", "country")
            ): "x"
            * 51
        },
        {rng.choice(("product_id", "product_category")): "y" * 40_000},
        {"total_amount": float("inf")},
    ]
    return {**event, **rng.choice(corruptions)} if rng.random() < 0.25 else event


def _make_raw_events(rng: random.Random) -> list[dict]:
    rows = []
    for file_no in range(18):
        day = file_no // 6
        file_metadata = {
            "file_id": (1 << 33) - file_no,
            "landed_at": _START + timedelta(day, hours=file_no % 3),
        }
        for line_no in range(20):
            event = (
                rng.choice(rows)
                if rows and rng.random() < 0.2
                else _make_dirty_event(rng, day)
            )
            rows.append({**event, **file_metadata, "line_no": line_no})
    return rows


def _files(rng: random.Random) -> list[dict]:
    def make_lines(day: int, fields=EVENT_FIELDS) -> list[str]:
        def maybe_quote(value):
            skip_quoting = (
                not isinstance(value, str)
                or not {",", '"'} & set(value)
                and rng.random() < 0.9
            )
            return value if skip_quoting else '"' + value.replace('"', '""') + '"'

        events = (_make_dirty_event(rng, day) for _ in range(15))
        return [
            make_csv_line(fields, **{name: maybe_quote(v) for name, v in event.items()})
            for event in events
        ]

    reordered_fields = (*reversed(EVENT_FIELDS), "campaign")
    initial_lines = make_lines(0)
    malformed_lines = [
        "",
        FEED_HEADER,
        "-- flushed --",
        "a,b,c",
        make_csv_line() + ",spare",
        ",,,,,,,,,,",
        "#note",
        "\\",
    ]
    invalid_number_lines = [
        make_csv_line(quantity=n) for n in ("2.0", "3000000000", "two")
    ] + [make_csv_line(product_price=n) for n in ("n/a", '"12,50"', "1d", "0x1p3")]
    file_specs = [
        (0, "a/events_batch_00001.csv", csv_text(*initial_lines, ending="\r\n")),
        (
            1,
            "a/events_batch_00001.csv",
            csv_text(*initial_lines[:5], *make_lines(1), "twice", "twice"),
        ),
        (1, "a/events_batch_00001.csv", ""),
        (
            2,
            "a/events_batch_00001.csv",
            csv_text(*initial_lines[5:], "twice", *make_lines(2)),
        ),
        (
            0,
            "a/events_batch_5.csv",
            "\n\r\n"
            + csv_text(*malformed_lines, *make_lines(0), *invalid_number_lines),
        ),
        (0, "a/events_batch_005.csv", csv_text()),
        (1, "a/events_batch_999999999999999999.csv", csv_text(*make_lines(1))[:-20]),
        (
            1,
            "a/b c/events_batch_2.csv",
            csv_text(
                *make_lines(1, reordered_fields), header=",".join(reordered_fields)
            ),
        ),
        (
            2,
            "a/b c/events_batch_4.csv",
            csv_text(*make_lines(2), header=FEED_HEADER.upper() + ",USER_ID"),
        ),
        (2, "../_odd*[name]:%20.txt", "\n".join(make_lines(2))),
        (2, "a/events_batch_7.csv.bak", csv_text(*initial_lines)),
        (2, "b/events_batch_3.csv", "\r\n"),
    ]
    return [
        make_csv_file_row(
            text,
            file_id=(1 << 33) + n,
            file_path=path,
            modified_at=_START + timedelta(day),
        )
        for n, (day, path, text) in enumerate(file_specs)
    ]


def _make_stored_events(rng: random.Random) -> list[dict]:
    events = [_event(rng, (0, 0, 0, 1, 6, 7, 14, 15, 27, 28, 40)) for _ in range(400)]
    events += [rng.choice(events) for _ in range(40)] + [events[0]] * 60
    # Add a burst of bot traffic that crosses midnight, with events exactly two seconds apart.
    bot_event = {
        **events[1],
        "user_id": "robot",
        "session_id": session(8),
        "device": "two\r\nlines\r",
    }
    events += [
        {**bot_event, "timestamp": _START + timedelta(1, seconds=2 * n - 40)}
        for n in range(45)
    ]
    delays = (None, -3, 0, 9.999999, 10, 10, 7200)
    rows = []
    for event, event_id in zip(events, rng.sample(range(1 << 40), len(events))):
        delay = rng.choice(delays)
        loaded_at = (
            None if delay is None else event["timestamp"] + timedelta(seconds=delay)
        )
        rows.append(
            {
                **event,
                "event_id": event_id,
                "created_at": loaded_at,
                "processed_at": loaded_at,
            }
        )
    return rows


def _make_stored_purchases(rng: random.Random, events: list[dict]) -> list[dict]:
    purchases = [
        e
        for e in events
        if e["event_type"] == "purchase"
        for _ in range(rng.choice((0, 1, 1, 1, 2)))
    ]
    return [
        {**e, "purchase_id": n << 30, "purchase_timestamp": e["timestamp"]}
        for n, e in enumerate(purchases)
    ]


def _make_stats_log(rng: random.Random, events: list[dict]) -> list[dict]:
    rows = []
    for stats_id in rng.sample(range(1000), 150):
        event = rng.choice(events[:80])
        row = {
            **event,
            "stats_id": stats_id,
            "hour": event["timestamp"].replace(minute=0, second=0, microsecond=0),
            "event_count": rng.choice((1, 1, 2)),
            "total_revenue": event["total_amount"],
            "unique_users": 1,
            "average_quantity": event["quantity"] and Decimal(event["quantity"]),
            "calculated_at": _random_timestamp(rng, (0,)).replace(minute=0),
        }
        nullable_columns = (
            "hour",
            "event_type",
            "product_category",
            "event_count",
            "calculated_at",
        )
        rows.append(
            {**row, rng.choice(nullable_columns): None} if rng.random() < 0.3 else row
        )
    return rows


def _make_user_summary(rng: random.Random) -> list[dict]:
    return [
        {
            "user_activity_id": n << 32,
            "user_id": user_id,
            "total_events": rng.choice((None, 7, 2**31 - 1)),
            "total_purchases": rng.choice((None, 3)),
            "total_spent": rng.choice(_AMOUNTS),
            "first_event_timestamp": rng.choice(
                (None, _random_timestamp(rng, (-9, 9)))
            ),
            "last_event_timestamp": rng.choice((None, _random_timestamp(rng, (-9, 9)))),
        }
        for n, user_id in enumerate(("guest", "ann", " ", "gone", "also gone"))
    ]


def _make_ingest_audit(rng: random.Random) -> list[dict]:
    return [
        {
            "audit_id": audit_id,
            "file_name": rng.choice(
                ["hot.csv"] * 8 + [f"{n}.csv" for n in range(15)] + [None]
            ),
            "records_processed": rng.choice((None, 100, 2**31 - 1)),
            "records_inserted": rng.choice((None, 0, 90)),
            "processing_start_time": (
                _random_timestamp(rng, (0, 1, 2)) if rng.random() < 0.9 else None
            ),
            "processing_duration_seconds": rng.choice(
                (None, *map(Decimal, ("-1", "0", "4.99", "5")))
            ),
            "status": rng.choice(
                ("failed", "failed", "failed", "success", "partial", "FAILED", None)
            ),
        }
        for audit_id in rng.sample(range(1000), 90)
    ]
