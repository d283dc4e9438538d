"""Fuzz-test message and CSV parsing against Python's json and csv modules."""

from __future__ import annotations

import csv
import io
import json
import random

from rxsettle import Tables
from rxsettle.sources.feedback_files import FEEDBACK_FIELDS, validate_feedback
from rxsettle.sources.messages import decode_deliveries
from tests.builders import FEEDBACK_FILE, build_landed_lines, values

# Synthetic message covering every JSON value type.
MESSAGE = r'{"dos": "a\n\u00e9\"", "x": [1.5e3, {"y": "\\z"}, true], "received_id": -120, "z":null}'


def generate_corrupted_messages(count: int) -> list[str]:
    rng, bodies = random.Random(6), []
    for _ in range(count):
        body = MESSAGE
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ 0e-/\t\n\x00é'])
            body = body[:offset] + inserted + body[offset + rng.choice([0, 0, 1, 9]) :]
        bodies.append(body)
    return bodies


def test_message_decodes_if_and_only_if_it_is_a_single_json_object(spark, tables):
    bodies = generate_corrupted_messages(6000)
    lines_df = Tables(
        spark, tables(landed_lines=build_landed_lines("queue", "m", *bodies))
    ).feed("queue")
    actual = values(decode_deliveries(lines_df), "delivery_no", "outcome", "dos")
    for body, (_, outcome, dos) in zip(bodies, actual, strict=True):
        try:
            message = json.loads(body)
        except ValueError:
            message = None
        assert (outcome == "decoded") == isinstance(message, dict), body
        if outcome == "decoded" and isinstance(message.get("dos", ""), str):
            assert dos == message.get("dos"), body


def test_feedback_fields_round_trip_through_csv(spark, tables):
    rng = random.Random(7)
    text_fields = FEEDBACK_FIELDS[:5]
    records = [
        ["".join(rng.choices(" ,\"'\\#\taé", k=rng.randrange(4))) for _ in text_fields]
        for _ in range(3000)
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(records)
    lines = build_landed_lines(
        "feedback", FEEDBACK_FILE, *csv_buffer.getvalue().splitlines()
    )
    source = Tables(spark, tables(landed_lines=lines))
    parsed_df = validate_feedback(source.feed("feedback"), source["payee_banks"])
    assert values(parsed_df, "line_no", *text_fields) == [
        (line_no, *(field or None for field in record))
        for line_no, record in enumerate(records, 1)
    ]
