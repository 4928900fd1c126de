"""A tiny hand-made extract with every edge case the current state and the report must handle.

All values are made up for the tests. Persons: A (two versions), B (two versions sharing a
time), C (one junk time), a NULL person key (two versions), D (no periods).
"""

from __future__ import annotations

from decimal import Decimal

VERSIONS = [
    (1, 101, "A", "2024-01-01 08:00:00.000000"),
    (2, 101, "A", "2024-02-01 08:00:00.000000"),
    (9, 102, "B", "2024-01-01 08:00:00.000000"),
    (10, 102, "B", "2024-01-01 08:00:00.000000"),
    (11, 103, "C", "junk"),
    (12, 103, "C", "2020-01-01 00:00:00.000000"),
    (13, 104, None, "2024-01-01 08:00:00.000000"),
    (14, 105, None, "2024-03-01 08:00:00.000000"),
    (15, 106, "D", "2024-01-01 08:00:00.000000"),
]
VERSION_SCHEMA = "id bigint, nld_id bigint, so_so_bhxh string, created_at string"

PERIODS = [
    (1, 2, 101, "202311", "202401", "U1", "1,000"),
    (2, 2, 101, " 202401.0", "202402", "U2", "0"),
    (3, 10, 102, "202401", "202401", "U1", "2000.505"),
    (4, 9, 102, "202401", "202401", "U1", "3000"),
    (5, 12, 103, "202404", "202404", None, None),
    (6, 14, 105, "202402", "202402", "U3", "500"),
    (7, 1, 101, "202313", "202401", "U1", "abc"),
    (8, 99, 101, "202401", "202401", "U1", "100"),
    (9, 2, 999, "202401", "202401", "U1", "abc"),
    (10, 2, None, "202401", "202401", "U1", "100"),
    (11, 2, 101, "202313", "202401", "U1", "100"),
    (12, 2, 101, "195912", "202401", "U1", "100"),
    (13, 2, 101, "202401", "209901", "U1", "100"),
    (14, 2, 101, "202403", "202401", "U1", "100"),
    (15, 2, 101, None, "202401", "U1", "100"),
    (16, 2, 101, "202401", "202401", "U1", "-5"),
    (17, 2, 101, "202401", "202401", "U1", "1e3"),
    (18, 12, 103, "202405", "202405", "U1", "99999999999999999"),
]
PERIOD_SCHEMA = (
    "id bigint, master_id bigint, nld_id bigint, tu_thang string, den_thang string, ma_don_vi string, muc_luong string"
)

CURRENT_MASTER_IDS = [2, 10, 12, 14, 15]
VALID_PERIOD_IDS = [1, 2, 3, 5, 6]
REASONS = {
    "MASTER_NOT_CURRENT": [4, 7, 8],
    "NLD_ID_MISMATCH": [9, 10],
    "INVALID_VALUE": [11, 12, 13, 14, 15, 16, 17, 18],
}
RAW_LINK_VIOLATIONS = [8, 9]
RAW_MONTH_VIOLATIONS = [2, 7, 11, 14]

REPORT = [
    ("202311", 1, 1, Decimal("1000.00"), Decimal("1000.000000"), 0),
    ("202312", 1, 1, Decimal("1000.00"), Decimal("1000.000000"), 0),
    ("202401", 2, 2, Decimal("3000.51"), Decimal("1500.255000"), 1),
    ("202402", 1, 2, Decimal("500.00"), Decimal("500.000000"), 1),
    ("202404", 1, 0, Decimal("0.00"), None, 0),
]
SPINE = ["202311", "202312", "202401", "202402", "202403", "202404"]


def frames(spark):
    return (
        spark.createDataFrame(VERSIONS, VERSION_SCHEMA),
        spark.createDataFrame(PERIODS, PERIOD_SCHEMA),
    )
