"""Column names of the insurance-history tables and the shapes the layers store.

The operators take column names as keyword parameters; these constants are their defaults.
"""

from __future__ import annotations

# Parent (version) table columns, in export order.
VERSION_COLUMNS = [
    "id", "nld_id", "so_so_bhxh", "created_at", "thang_bd", "thang_kt", "tt_tg_bhxh",
    "ma_cd", "dd_ma_don_vi", "dd_ty_le_no_bhxh", "nghi_viec", "raw_response",
]

# Child (period) table columns, in export order.
PERIOD_COLUMNS = [
    "id", "master_id", "nld_id", "tu_thang", "den_thang", "ma_don_vi", "ten_don_vi",
    "loai_dt", "chuc_danh_cv", "noi_lam_viec", "muc_luong", "tyle_bhxh", "is_bhxh",
    "ghi_chu", "created_at",
]

# Roles of the columns that drive the logic.
ID = "id"
PARENT_ID = "master_id"
OWNER = "nld_id"
ENTITY_KEY = "so_so_bhxh"
VERSION_TIME = "created_at"
START = "tu_thang"
END = "den_thang"
UNIT = "ma_don_vi"
AMOUNT = "muc_luong"

# Columns a delivered CSV header must hold (upper-case source names).
REQUIRED_MASTER_COLUMNS = ["ID", "NLD_ID", "SO_SO_BHXH", "CREATED_AT"]
REQUIRED_DETAIL_COLUMNS = [
    "ID", "MASTER_ID", "NLD_ID", "TU_THANG", "DEN_THANG", "MA_DON_VI", "MUC_LUONG", "CREATED_AT",
]

# Integer id columns of the source tables; every other column is text.
INTEGER_ID_COLUMNS = {"ID", "MASTER_ID", "NLD_ID"}

# Declared types of the period table (source DDL), for apply_schema.
DECLARED_PERIOD_TYPES = {
    "muc_luong": "decimal(19,4)",
    "tyle_bhxh": "decimal(10,4)",
    "is_bhxh": "tinyint",
    "created_at": "timestamp",
}

# Declared length limits and nullability of the source DDL, for check_constraints.
DECLARED_MAX_LENGTHS = {
    "insured_versions": {"so_so_bhxh": 50},
    "insured_periods": {"ten_don_vi": 500},
}
DECLARED_NOT_NULL = {
    "insured_versions": ["id", "nld_id", "created_at"],
    "insured_periods": ["id", "nld_id", "created_at"],
}

# Quarantine reasons, in priority order.
MASTER_NOT_CURRENT = "MASTER_NOT_CURRENT"
NLD_ID_MISMATCH = "NLD_ID_MISMATCH"
INVALID_VALUE = "INVALID_VALUE"
REASONS = [MASTER_NOT_CURRENT, NLD_ID_MISMATCH, INVALID_VALUE]

# Layer labels stored in the ``layer`` column.
BRONZE = "BRONZE"
SILVER = "SILVER"
QUARANTINE = "QUARANTINE"
GOLD = "GOLD"

# Monthly report columns and types.
REPORT_MONTH = "THANG_ID"
REPORT_YEAR = "NAM"
REPORT_COLUMNS = [
    "THANG_ID", "SO_NGUOI_THAM_GIA", "SO_DON_VI", "TONG_QUY_LUONG", "LUONG_BINH_QUAN",
    "SO_NGUOI_LUONG_0",
]
TOTAL_TYPE = "decimal(38,2)"
MEAN_TYPE = "decimal(22,6)"
AMOUNT_TYPE = "decimal(18,2)"
