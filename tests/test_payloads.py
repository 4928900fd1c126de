"""Reading JSON responses: every value on its own, against Python's json on the dirty table."""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from row_bags import bag

from spanlake.sources import payloads
from spanlake.sources.tables import read_table

# Responses below are made up for the test.
ROWS = [
    (1, '{"data":{"nldId":"12","thangBd":201401,"soSoBhxh":5,"namTgBhxh":"x","nghiViec":true,"thangDongDen":{"tyLeNoBhxh":"0.175","maDonVi":"A"},'
        '"listDetails":[{"mucLuong":"chưa có","tuThang":201402,"ghiChu":"a\\n\\"b\\" \\u00e9"},{"mucLuong":1.5e3,"isBhxh":"1","new":{"x":1}}]}}'),
    (1, '{"data":{"listDetails":[]}}'), (2, '{"data":{"listDetails":null,"thangDongDen":null,"nldId":1.5}}'), (3, '{"data":{"listDetails":"no","nldId":{}}}'),
    (4, '{"data":null}'), (5, '{"status":"OK"}'), (6, '{"data":{"nldId":1}'), (7, ""), (8, None), (9, "[1]"), (10, '{"data":[1]}'), (11, '{"data":{}} x'), (12, '{"data":{}},{"data":{}}'),
]


def value(holder, column: str, kind: str):
    for part in payloads.json_path(column)[2:].split("."):
        holder = holder.get(part) if isinstance(holder, dict) else None
    if holder is None or isinstance(holder, (bool, dict, list)):
        return None
    if kind in ("string", payloads.MONTH):
        return str(holder) if isinstance(holder, str) or kind == payloads.MONTH and isinstance(holder, int) else None
    try:
        number = Decimal(str(holder).strip())
    except InvalidOperation:
        return None
    if kind.startswith("decimal"):
        return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return int(number) if number == math.floor(number) else None


def plain_rows(responses) -> list[tuple]:
    found = []
    for key, text in responses:
        try:
            data = json.loads(text or "")
        except ValueError:
            continue
        data = data.get("data") if isinstance(data, dict) else None
        if not isinstance(data, dict):
            continue
        master = [value(data, c, t) for c, t in payloads.MASTER_COLUMNS.items()]
        periods = data.get("listDetails")
        periods = list(enumerate(periods, 1)) if isinstance(periods, list) and periods else [(None, {})]
        found += [(key, *master, n, *[value(p, c, t) for c, t in payloads.DETAIL_COLUMNS.items()]) for n, p in periods]
    return found


def test_values_fail_alone(spark, scratch):
    responses = spark.createDataFrame([(i, "2026-01-01", t) for i, t in ROWS], "id bigint, created_at string, raw_response string")
    master, detail, quarantine = payloads.store_payloads(responses, scratch)
    rows = master.join(detail.drop("id"), "response_no", "left").drop("response_no", "created_at")
    assert bag(rows.collect()) == bag(plain_rows(ROWS))
    assert master.count() == 4 and detail.count() == 2
    assert sorted((r.id, r.raw_response) for r in quarantine.where("id <> 8").collect()) == [(i, t) for i, t in ROWS if i > 3 and i != 8]


def test_dirty_responses_equal_a_plain_reading(spark, odd_dir):
    source = [(r.id, r.raw_response) for r in read_table(spark, odd_dir, "insured_payloads").collect()]
    expected = plain_rows(source)
    assert expected and bag(payloads.flattened_payloads(spark, odd_dir).collect()) == bag(expected)
