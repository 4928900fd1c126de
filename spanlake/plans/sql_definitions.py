"""DuckDB SQL stating what the jobs return, written directly from their definitions.

Each constant is a complete query over the raw tables registered as views under their names
(``insured_versions``, ``insured_periods``). They expand intervals month by month and count
distinct values the obvious way, so they are an independent statement of the same results
the Spark jobs compute with sweeps and islands; the tests compare the two.
"""

from __future__ import annotations

# Shared definitions: current versions, cleaned and classified periods, report rows.
_STATE = r"""
WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_at,
           '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_cast(created_at AS TIMESTAMP) END AS _ts
  FROM insured_versions
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY so_so_bhxh
    ORDER BY _ts DESC NULLS LAST, id DESC, nld_id DESC NULLS LAST, so_so_bhxh DESC NULLS LAST,
             created_at DESC NULLS LAST, thang_bd DESC NULLS LAST, thang_kt DESC NULLS LAST,
             tt_tg_bhxh DESC NULLS LAST, ma_cd DESC NULLS LAST, dd_ma_don_vi DESC NULLS LAST,
             dd_ty_le_no_bhxh DESC NULLS LAST, nghi_viec DESC NULLS LAST, md5(raw_response) DESC NULLS LAST
  ) AS _rn
  FROM v
),
cur AS (SELECT * EXCLUDE (_ts, _rn) FROM ranked WHERE _rn = 1),
cur_ids AS (SELECT DISTINCT id FROM cur),
cur_pairs AS (SELECT DISTINCT id, nld_id FROM cur),
p0 AS (
  SELECT *, trim(tu_thang, ' ') AS _t1, trim(den_thang, ' ') AS _t2,
         regexp_replace(trim(muc_luong, ' '), ',', '', 'g') AS _a
  FROM insured_periods
),
p1 AS (
  SELECT * EXCLUDE (_t1, _t2, _a),
    tu_thang AS _raw_tu_thang, den_thang AS _raw_den_thang, muc_luong AS _raw_muc_luong,
    CASE WHEN ends_with(_t1, '.0') THEN left(_t1, length(_t1) - 2) ELSE _t1 END AS _c1,
    CASE WHEN ends_with(_t2, '.0') THEN left(_t2, length(_t2) - 2) ELSE _t2 END AS _c2,
    CASE WHEN regexp_full_match(_a, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN try_cast(trim(_a, e' \t\n\r\f\x0B') AS DECIMAL(18,2)) END AS _amt,
    muc_luong IS NULL OR (regexp_full_match(_a, '[0-9]+(\.[0-9]+)?')
                          AND try_cast(_a AS DECIMAL(18,2)) IS NOT NULL) AS _valid_MUC_LUONG
  FROM p0
),
p2 AS (
  SELECT *,
    CASE WHEN _c1 IS NULL THEN NULL ELSE coalesce(regexp_full_match(_c1, '[0-9]{6}')
      AND try_cast(_c1[1:4] AS INTEGER) BETWEEN 1960 AND 2026
      AND try_cast(_c1[5:6] AS INTEGER) BETWEEN 1 AND 12, false) END AS _valid_TU_THANG,
    CASE WHEN _c2 IS NULL THEN NULL ELSE coalesce(regexp_full_match(_c2, '[0-9]{6}')
      AND try_cast(_c2[1:4] AS INTEGER) BETWEEN 1960 AND 2026
      AND try_cast(_c2[5:6] AS INTEGER) BETWEEN 1 AND 12, false) END AS _valid_DEN_THANG,
    _c1 <= _c2 AS _valid_period_range,
    EXISTS (SELECT 1 FROM cur_ids c WHERE c.id = p1.master_id) AS _is_current,
    EXISTS (SELECT 1 FROM cur_pairs c WHERE c.id = p1.master_id
            AND c.nld_id IS NOT DISTINCT FROM p1.nld_id) AS _owner_ok
  FROM p1
),
classified AS (
  SELECT *,
    CASE WHEN NOT _is_current THEN 'MASTER_NOT_CURRENT'
         WHEN NOT _owner_ok THEN 'NLD_ID_MISMATCH'
         WHEN NOT coalesce(_valid_TU_THANG AND _valid_DEN_THANG AND _valid_period_range
                           AND _valid_MUC_LUONG, false) THEN 'INVALID_VALUE'
    END AS _quarantine_reason
  FROM p2
),
silver AS (
  SELECT id, master_id, nld_id, _c1 AS tu_thang, _c2 AS den_thang, ma_don_vi, ten_don_vi, loai_dt,
         chuc_danh_cv, noi_lam_viec, _amt AS muc_luong, tyle_bhxh, is_bhxh, ghi_chu, created_at,
         'SILVER' AS layer
  FROM classified WHERE _quarantine_reason IS NULL
),
report_rows AS (
  SELECT s.id, s.master_id, m.so_so_bhxh AS person, s.ma_don_vi AS unit, s.muc_luong AS amount,
         CAST(s.tu_thang[1:4] AS INTEGER) * 12 + CAST(s.tu_thang[5:6] AS INTEGER) - 1 AS lo,
         CAST(s.den_thang[1:4] AS INTEGER) * 12 + CAST(s.den_thang[5:6] AS INTEGER) - 1 AS hi
  FROM silver s JOIN cur m ON s.master_id = m.id
),
row_months AS (
  SELECT r.*, unnest(generate_series(lo, hi)) AS mi FROM report_rows r
)
"""

# Half-up mean to six places from a sum of 2-place amounts and a count, exactly.
_MEAN = (
    "CASE WHEN {n} > 0 THEN CAST(CAST((2 * CAST(round({s} * 100) AS HUGEINT) * 10000 + {n}) // (2 * {n}) "
    "AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) END"
)

CURRENT_VERSIONS = _STATE + "SELECT * FROM cur"

SILVER_PERIODS = _STATE + "SELECT * FROM silver"

REJECTED_PERIODS = _STATE + """
SELECT id, master_id, nld_id, _c1 AS tu_thang, _c2 AS den_thang, ma_don_vi, _amt AS muc_luong,
       _raw_tu_thang, _raw_den_thang, _raw_muc_luong, _valid_TU_THANG, _valid_DEN_THANG,
       _valid_period_range, _valid_MUC_LUONG, _quarantine_reason, 'QUARANTINE' AS layer
FROM classified WHERE _quarantine_reason IS NOT NULL
"""

MONTHLY_PARTICIPATION = _STATE + f"""
SELECT printf('%04d%02d', mi // 12, mi % 12 + 1) AS THANG_ID,
       count(DISTINCT person) AS SO_NGUOI_THAM_GIA,
       count(DISTINCT unit) AS SO_DON_VI,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS TONG_QUY_LUONG,
       {_MEAN.format(s="sum(amount) FILTER (WHERE amount > 0)", n="count(*) FILTER (WHERE amount > 0)")}
         AS LUONG_BINH_QUAN,
       count(DISTINCT person) FILTER (WHERE amount = 0) AS SO_NGUOI_LUONG_0
FROM row_months GROUP BY mi ORDER BY THANG_ID
"""

UNIT_PARTICIPATION = _STATE + f"""
SELECT printf('%04d%02d', mi // 12, mi % 12 + 1) AS THANG_ID, unit AS ma_don_vi,
       count(DISTINCT person) AS SO_NGUOI_THAM_GIA,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS TONG_QUY_LUONG,
       {_MEAN.format(s="sum(amount) FILTER (WHERE amount > 0)", n="count(*) FILTER (WHERE amount > 0)")}
         AS LUONG_BINH_QUAN,
       count(DISTINCT person) FILTER (WHERE amount = 0) AS SO_NGUOI_LUONG_0
FROM row_months GROUP BY mi, unit
"""

YEARLY_PARTICIPATION = _STATE + f"""
SELECT printf('%04d', mi // 12) AS NAM,
       count(DISTINCT person) AS SO_NGUOI_THAM_GIA,
       count(DISTINCT unit) AS SO_DON_VI,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS TONG_QUY_LUONG,
       {_MEAN.format(s="sum(amount) FILTER (WHERE amount > 0)", n="count(*) FILTER (WHERE amount > 0)")}
         AS LUONG_BINH_QUAN,
       count(DISTINCT person) FILTER (WHERE amount = 0) AS SO_NGUOI_LUONG_0
FROM row_months GROUP BY mi // 12 ORDER BY NAM
"""

MONTH_SPINE = _STATE + """
SELECT printf('%04d%02d', m // 12, m % 12 + 1) AS THANG_ID
FROM (SELECT unnest(generate_series(min(lo), max(hi))) AS m FROM (
  SELECT CAST(tu_thang[1:4] AS INTEGER) * 12 + CAST(tu_thang[5:6] AS INTEGER) - 1 AS lo,
         CAST(den_thang[1:4] AS INTEGER) * 12 + CAST(den_thang[5:6] AS INTEGER) - 1 AS hi FROM silver))
WHERE m IS NOT NULL ORDER BY THANG_ID
"""

PERSON_COVERAGE = _STATE + """
SELECT person AS so_so_bhxh, count(DISTINCT mi) AS covered_months,
       printf('%04d%02d', min(mi) // 12, min(mi) % 12 + 1) AS first_month,
       printf('%04d%02d', max(mi) // 12, max(mi) % 12 + 1) AS last_month,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM row_months x WHERE x.person = rm.person AND x.mi = rm.mi - 1)) AS spans
FROM (SELECT DISTINCT person, mi FROM row_months WHERE person IS NOT NULL) rm
GROUP BY person
"""

RAW_LINK_VIOLATIONS = """
SELECT count(*) AS violations FROM insured_periods p
WHERE p.master_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM insured_versions v WHERE v.id = p.master_id)
   OR EXISTS (SELECT 1 FROM insured_versions v WHERE v.id = p.master_id
              AND v.nld_id IS NOT NULL AND p.nld_id IS NOT NULL AND v.nld_id <> p.nld_id)
"""

RAW_MONTH_VIOLATIONS = r"""
SELECT count(*) AS violations FROM insured_periods
WHERE (tu_thang IS NOT NULL AND (NOT regexp_full_match(tu_thang, '[0-9]{6}')
       OR right(tu_thang, 2) NOT IN ('01','02','03','04','05','06','07','08','09','10','11','12')))
   OR (den_thang IS NOT NULL AND (NOT regexp_full_match(den_thang, '[0-9]{6}')
       OR right(den_thang, 2) NOT IN ('01','02','03','04','05','06','07','08','09','10','11','12')))
   OR (tu_thang IS NOT NULL AND den_thang IS NOT NULL AND tu_thang > den_thang)
"""

ORPHAN_PERIODS = """
SELECT id, master_id, nld_id FROM insured_periods p
WHERE NOT EXISTS (SELECT 1 FROM insured_versions v WHERE v.id = p.master_id)
"""

# Cleaning and flags, one row per raw period -------------------------------------------------

CLEANED_MONTHS = _STATE + "SELECT id, master_id, _c1 AS tu_thang, _c2 AS den_thang FROM p2"

MONTH_FLAGS = _STATE + "SELECT id, _c1 AS tu_thang, _c2 AS den_thang, _valid_TU_THANG, _valid_DEN_THANG FROM p2"

PERIOD_ORDER_FLAGS = _STATE + "SELECT id, _c1 AS tu_thang, _c2 AS den_thang, _valid_period_range FROM p2"

AMOUNTS = _STATE + "SELECT id, _raw_muc_luong AS muc_luong_raw, _amt AS muc_luong FROM p2"

AMOUNT_FLAGS = _STATE + "SELECT id, _raw_muc_luong AS muc_luong_raw, _valid_MUC_LUONG FROM p2"

# Linking to current versions ----------------------------------------------------------------

OWNER_MATCHES = _STATE + "SELECT id, master_id, nld_id, _owner_ok AS owner_matches FROM p2 WHERE _is_current"

PERIODS_WITH_CURRENT_PARENT = _STATE + """
SELECT p.id, p.master_id, p.nld_id, c.id AS current_master_id, c.nld_id AS current_nld_id
FROM insured_periods p LEFT JOIN cur_pairs c ON p.master_id = c.id
"""

CURRENT_PERIODS = _STATE + """
SELECT * FROM insured_periods p WHERE EXISTS (SELECT 1 FROM cur_ids c WHERE c.id = p.master_id)
"""

CURRENT_LINK_KEYS = _STATE + "SELECT id, nld_id FROM cur_pairs"

VALID_SPLIT = _STATE + """
SELECT id, master_id, coalesce(_valid_TU_THANG AND _valid_DEN_THANG AND _valid_period_range
                               AND _valid_MUC_LUONG, false) AS is_valid
FROM p2 WHERE _is_current AND _owner_ok
"""

QUARANTINE_BY_REASON = _STATE + """
SELECT id, master_id, _quarantine_reason FROM classified WHERE _quarantine_reason IS NOT NULL
"""

PERIODS_WITH_PERSON = _STATE + """
SELECT s.id, s.master_id, m.so_so_bhxh, s.tu_thang, s.den_thang, s.ma_don_vi, s.muc_luong
FROM silver s JOIN cur m ON s.master_id = m.id
"""

REPORTING_VIEW = _STATE + """
SELECT s.id, s.master_id, m.so_so_bhxh, m.nld_id AS worker_id, m.created_at AS version_created_at,
       s.tu_thang, s.den_thang, s.ma_don_vi, s.muc_luong
FROM silver s JOIN cur m ON s.master_id = m.id
"""

LAYER_LABELS = _STATE + """
SELECT 'silver_masters' AS table_name, id, 'SILVER' AS layer FROM cur
UNION ALL SELECT 'silver_periods', id, 'SILVER' FROM silver
UNION ALL SELECT 'quarantine', id, 'QUARANTINE' FROM classified WHERE _quarantine_reason IS NOT NULL
"""

# Report measures, spine and month pairs ---------------------------------------------------

_MONTHLY = MONTHLY_PARTICIPATION.replace("ORDER BY THANG_ID", "")

MONTHLY_PEOPLE = f"SELECT THANG_ID, SO_NGUOI_THAM_GIA AS people FROM ({_MONTHLY})"
MONTHLY_UNITS = f"SELECT THANG_ID, SO_DON_VI AS units FROM ({_MONTHLY})"
MONTHLY_TOTAL = f"SELECT THANG_ID, TONG_QUY_LUONG AS total FROM ({_MONTHLY})"
MONTHLY_MEAN = f"SELECT THANG_ID, LUONG_BINH_QUAN AS mean_amount FROM ({_MONTHLY})"
MONTHLY_ZERO_PEOPLE = f"SELECT THANG_ID, SO_NGUOI_LUONG_0 AS zero_people FROM ({_MONTHLY})"
FIRST_REPORT_MONTHS = f"SELECT * FROM ({_MONTHLY}) ORDER BY THANG_ID LIMIT 20"

FIRST_AND_LAST_MONTH = _STATE + "SELECT min(tu_thang) AS first_month, max(den_thang) AS last_month FROM silver"

PERIOD_MONTHS = _STATE + """
SELECT id, printf('%04d%02d', mi // 12, mi % 12 + 1) AS THANG_ID, CAST(mi AS INTEGER) AS month_index
FROM (SELECT id, unnest(generate_series(
        CAST(tu_thang[1:4] AS INTEGER) * 12 + CAST(tu_thang[5:6] AS INTEGER) - 1,
        CAST(den_thang[1:4] AS INTEGER) * 12 + CAST(den_thang[5:6] AS INTEGER) - 1)) AS mi FROM silver)
"""

MONTHS_WITH_PERIODS = _STATE + """
SELECT printf('%04d%02d', mi // 12, mi % 12 + 1) AS THANG_ID, id, master_id, ma_don_vi, muc_luong
FROM (SELECT s.*, unnest(generate_series(
        CAST(tu_thang[1:4] AS INTEGER) * 12 + CAST(tu_thang[5:6] AS INTEGER) - 1,
        CAST(den_thang[1:4] AS INTEGER) * 12 + CAST(den_thang[5:6] AS INTEGER) - 1)) AS mi FROM silver s)
"""

# Spans per person and per unit -------------------------------------------------------------

_PERSON_MONTHS = """
, pm AS (SELECT DISTINCT person, mi FROM row_months WHERE person IS NOT NULL),
pg AS (SELECT person, mi, mi - row_number() OVER (PARTITION BY person ORDER BY mi) AS g FROM pm),
spans AS (SELECT person, min(mi) AS lo, max(mi) AS hi FROM pg GROUP BY person, g)
"""

PERSON_SPANS = _STATE + _PERSON_MONTHS + """
SELECT person AS so_so_bhxh, printf('%04d%02d', lo // 12, lo % 12 + 1) AS island_start,
       printf('%04d%02d', hi // 12, hi % 12 + 1) AS island_end, hi - lo + 1 AS months
FROM spans
"""

PERSON_GAPS = _STATE + _PERSON_MONTHS + """
SELECT so_so_bhxh, printf('%04d%02d', (hi + 1) // 12, (hi + 1) % 12 + 1) AS gap_start,
       printf('%04d%02d', (nlo - 1) // 12, (nlo - 1) % 12 + 1) AS gap_end, nlo - hi - 1 AS months
FROM (SELECT person AS so_so_bhxh, hi, lead(lo) OVER (PARTITION BY person ORDER BY lo) AS nlo FROM spans)
WHERE nlo IS NOT NULL
"""

UNIT_JOINERS_LEAVERS = _STATE + """
, um AS (SELECT DISTINCT unit, person, mi FROM row_months WHERE person IS NOT NULL AND unit IS NOT NULL),
ug AS (SELECT unit, person, mi, mi - row_number() OVER (PARTITION BY unit, person ORDER BY mi) AS g FROM um),
us AS (SELECT unit, person, min(mi) AS lo, max(mi) AS hi FROM ug GROUP BY unit, person, g),
ev AS (SELECT unit, lo AS m, 1 AS j, 0 AS l FROM us UNION ALL SELECT unit, hi, 0, 1 FROM us)
SELECT printf('%04d%02d', m // 12, m % 12 + 1) AS THANG_ID, unit AS ma_don_vi, sum(j) AS joiners, sum(l) AS leavers
FROM ev GROUP BY m, unit
"""

TOP_UNITS = _STATE + """
, yu AS (SELECT mi // 12 AS y, unit, count(DISTINCT person) AS people FROM row_months
         WHERE person IS NOT NULL AND unit IS NOT NULL GROUP BY mi // 12, unit),
r AS (SELECT y, unit, people, row_number() OVER (PARTITION BY y ORDER BY people DESC, unit ASC) AS rk FROM yu)
SELECT printf('%04d', y) AS NAM, CAST(rk AS INTEGER) AS rank, unit AS ma_don_vi, people FROM r WHERE rk <= 5
"""

# Audits over the raw tables ----------------------------------------------------------------

BROKEN_PERIOD_LINKS = """
SELECT id, master_id, nld_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM insured_versions v WHERE v.id = p.master_id) THEN 'MISSING_MASTER'
            ELSE 'NLD_ID_MISMATCH' END AS reason
FROM insured_periods p
WHERE NOT EXISTS (SELECT 1 FROM insured_versions v WHERE v.id = p.master_id)
   OR EXISTS (SELECT 1 FROM insured_versions v WHERE v.id = p.master_id
              AND v.nld_id IS NOT NULL AND p.nld_id IS NOT NULL AND v.nld_id <> p.nld_id)
"""

DUPLICATE_RAW_IDS = """
SELECT 'insured_versions' AS table_name, id, count(*) AS copies,
       count(DISTINCT (id, nld_id, so_so_bhxh, created_at, thang_bd, thang_kt, tt_tg_bhxh, ma_cd, dd_ma_don_vi,
                       dd_ty_le_no_bhxh, nghi_viec, raw_response)) AS distinct_rows
FROM insured_versions GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'insured_periods', id, count(*),
       count(DISTINCT (id, master_id, nld_id, tu_thang, den_thang, ma_don_vi, ten_don_vi, loai_dt, chuc_danh_cv,
                       noi_lam_viec, muc_luong, tyle_bhxh, is_bhxh, ghi_chu, created_at))
FROM insured_periods GROUP BY id HAVING count(*) > 1
"""

DECLARED_CONSTRAINT_VIOLATIONS = """
SELECT 'insured_versions' AS table_name, 'primary_key' AS constraint_name,
       coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM insured_versions GROUP BY id HAVING count(*) > 1)), 0)
       AS violations
UNION ALL SELECT 'insured_versions', 'not_null_id', count(*) FILTER (WHERE id IS NULL) FROM insured_versions
UNION ALL SELECT 'insured_versions', 'not_null_nld_id', count(*) FILTER (WHERE nld_id IS NULL) FROM insured_versions
UNION ALL SELECT 'insured_versions', 'not_null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM insured_versions
UNION ALL SELECT 'insured_versions', 'length_so_so_bhxh', count(*) FILTER (WHERE length(so_so_bhxh) > 50) FROM insured_versions
UNION ALL SELECT 'insured_periods', 'primary_key',
       coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM insured_periods GROUP BY id HAVING count(*) > 1)), 0)
UNION ALL SELECT 'insured_periods', 'not_null_id', count(*) FILTER (WHERE id IS NULL) FROM insured_periods
UNION ALL SELECT 'insured_periods', 'not_null_nld_id', count(*) FILTER (WHERE nld_id IS NULL) FROM insured_periods
UNION ALL SELECT 'insured_periods', 'not_null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM insured_periods
UNION ALL SELECT 'insured_periods', 'length_ten_don_vi', count(*) FILTER (WHERE length(ten_don_vi) > 500) FROM insured_periods
UNION ALL SELECT 'insured_periods', 'foreign_key_master', count(*) FROM insured_periods p
          WHERE NOT EXISTS (SELECT 1 FROM insured_versions v WHERE v.id = p.master_id)
"""

VERSIONS_PER_PERSON = _STATE + """
, dv AS (SELECT so_so_bhxh, count(*) AS versions FROM (SELECT DISTINCT * FROM insured_versions) GROUP BY so_so_bhxh),
ids AS (SELECT DISTINCT so_so_bhxh, id FROM insured_versions),
pc AS (SELECT i.so_so_bhxh, count(p.id) AS periods FROM ids i LEFT JOIN insured_periods p ON p.master_id = i.id
       GROUP BY i.so_so_bhxh)
SELECT dv.so_so_bhxh, dv.versions, pc.periods, c.id AS current_id
FROM dv JOIN pc ON dv.so_so_bhxh IS NOT DISTINCT FROM pc.so_so_bhxh
        JOIN cur c ON dv.so_so_bhxh IS NOT DISTINCT FROM c.so_so_bhxh
"""

HISTORY_NOT_IN_CURRENT = _STATE + """
, superseded AS (SELECT so_so_bhxh, id FROM ranked WHERE _rn > 1),
old AS (SELECT DISTINCT s.so_so_bhxh, p._c1 AS tu_thang, p._c2 AS den_thang
        FROM p2 p JOIN superseded s ON p.master_id = s.id
        WHERE s.so_so_bhxh IS NOT NULL AND p._valid_TU_THANG AND p._valid_DEN_THANG),
kept AS (SELECT c.so_so_bhxh, p._c1 AS tu_thang, p._c2 AS den_thang FROM p2 p JOIN cur c ON p.master_id = c.id)
SELECT * FROM old o WHERE NOT EXISTS (
  SELECT 1 FROM kept k WHERE k.so_so_bhxh = o.so_so_bhxh AND k.tu_thang = o.tu_thang AND k.den_thang = o.den_thang)
"""

QUARANTINE_BALANCE = _STATE + """
, c AS (SELECT coalesce(_quarantine_reason, 'SILVER') AS reason, count(*) AS rows FROM classified GROUP BY 1)
SELECT reason, rows, (SELECT sum(rows) FROM c) = (SELECT count(*) FROM insured_periods) AS balanced FROM c
"""

RAW_TABLE_ROWS = """
SELECT 'insured_versions' AS table_name, count(*) AS rows FROM insured_versions
UNION ALL SELECT 'insured_periods', count(*) FROM insured_periods
UNION ALL SELECT 'insured_versions_next', count(*) FROM insured_versions_next
UNION ALL SELECT 'insured_periods_next', count(*) FROM insured_periods_next
UNION ALL SELECT 'extract_files', count(*) FROM extract_files
"""

EXPECTED_ROW_COUNTS = """
SELECT 'master' AS dataset, CAST(142857 AS BIGINT) AS expected, count(*) AS actual, count(*) = 142857 AS passed
FROM insured_versions
UNION ALL SELECT 'detail', CAST(1000000 AS BIGINT), count(*), count(*) = 1000000 FROM insured_periods
"""

HEADER_COLUMNS = """
SELECT file_name, CAST(pos AS INTEGER) AS position, column_name, 'string' AS data_type, true AS nullable
FROM (SELECT file_name, unnest(string_split(content, ',')) AS column_name,
             unnest(generate_series(1, len(string_split(content, ',')))) AS pos
      FROM extract_files WHERE row_no = 0)
"""

# Checks of the current state ------------------------------------------------------------------

SILVER_PERIOD_ORDER = _STATE + "SELECT count(*) AS violations FROM silver WHERE tu_thang > den_thang"

SILVER_ORPHANS = _STATE + """
SELECT count(*) AS violations FROM silver s WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = s.master_id)
"""

SILVER_OWNER_MISMATCHES = _STATE + """
SELECT count(*) AS violations FROM silver s
WHERE EXISTS (SELECT 1 FROM cur c WHERE c.id = s.master_id AND c.nld_id IS DISTINCT FROM s.nld_id)
"""

ENTITY_KEYS_WITH_SEVERAL_MASTERS = _STATE + """
SELECT so_so_bhxh, count(*) AS rows FROM cur GROUP BY so_so_bhxh HAVING count(*) > 1
"""

ANY_REVERSED_PERIOD = _STATE + "SELECT count(*) > 0 AS found FROM silver WHERE tu_thang > den_thang"

# Later extract ------------------------------------------------------------------------------

_UNION_VERSIONS = """
WITH insured_versions AS (
  SELECT * FROM insured_versions
  UNION ALL
  SELECT * FROM insured_versions_next n WHERE NOT EXISTS (
    SELECT 1 FROM insured_versions f WHERE f IS NOT DISTINCT FROM n))
"""

MERGED_CURRENT_VERSIONS = _UNION_VERSIONS + "SELECT * FROM (" + CURRENT_VERSIONS + ")"

RESENT_COUNTS = """
SELECT 'versions' AS table_name,
       (SELECT count(*) FROM insured_versions_next n WHERE EXISTS (
          SELECT 1 FROM insured_versions f WHERE f IS NOT DISTINCT FROM n)) AS resent,
       (SELECT count(*) FROM insured_versions_next) AS total
UNION ALL
SELECT 'periods',
       (SELECT count(*) FROM insured_periods_next n WHERE EXISTS (
          SELECT 1 FROM insured_periods f WHERE f IS NOT DISTINCT FROM n)),
       (SELECT count(*) FROM insured_periods_next)
"""

_UNION_BOTH = """
WITH insured_versions AS (
  SELECT * FROM insured_versions
  UNION ALL
  SELECT * FROM insured_versions_next n WHERE NOT EXISTS (
    SELECT 1 FROM insured_versions f WHERE f IS NOT DISTINCT FROM n)),
insured_periods AS (
  SELECT * FROM insured_periods
  UNION ALL
  SELECT * FROM insured_periods_next n WHERE NOT EXISTS (
    SELECT 1 FROM insured_periods f WHERE f IS NOT DISTINCT FROM n))
"""

MERGED_MONTHLY_PARTICIPATION = _UNION_BOTH + "SELECT * FROM (" + MONTHLY_PARTICIPATION + ")"

RAW_VERSIONS = "SELECT * FROM insured_versions"

TYPED_PERIODS = r"""
WITH c AS (
  SELECT id, muc_luong AS m0, tyle_bhxh AS t0, is_bhxh AS b0, created_at AS c0,
         try_cast(trim(muc_luong, ' ') AS DECIMAL(19,4)) AS muc_luong,
         try_cast(trim(tyle_bhxh, ' ') AS DECIMAL(10,4)) AS tyle_bhxh,
         try_cast(trim(is_bhxh, ' ') AS TINYINT) AS is_bhxh,
         CASE WHEN regexp_full_match(created_at,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_cast(created_at AS TIMESTAMP) END AS created_at
  FROM insured_periods
)
SELECT id, muc_luong, tyle_bhxh, is_bhxh, created_at,
       list_filter([
         CASE WHEN c0 IS NOT NULL AND created_at IS NULL THEN 'created_at' END,
         CASE WHEN b0 IS NOT NULL AND is_bhxh IS NULL THEN 'is_bhxh' END,
         CASE WHEN m0 IS NOT NULL AND muc_luong IS NULL THEN 'muc_luong' END,
         CASE WHEN t0 IS NOT NULL AND tyle_bhxh IS NULL THEN 'tyle_bhxh' END], lambda x: x IS NOT NULL) AS cast_errors
FROM c
"""

UNIT_PARTICIPATION_BY_YEAR = _STATE + f"""
SELECT printf('%04d', mi // 12) AS NAM, unit AS ma_don_vi,
       count(DISTINCT person) AS SO_NGUOI_THAM_GIA,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS TONG_QUY_LUONG,
       {_MEAN.format(s="sum(amount) FILTER (WHERE amount > 0)", n="count(*) FILTER (WHERE amount > 0)")}
         AS LUONG_BINH_QUAN,
       count(DISTINCT person) FILTER (WHERE amount = 0) AS SO_NGUOI_LUONG_0
FROM row_months GROUP BY mi // 12, unit
"""

REJECTS_BY_START_MONTH = _STATE + """
SELECT CASE WHEN _valid_TU_THANG THEN _c1 END AS THANG_ID, _quarantine_reason, count(*) AS rows
FROM classified WHERE _quarantine_reason IS NOT NULL GROUP BY 1, 2
"""

REPORT_CHANGES = f"""
WITH b AS ({_MONTHLY}),
a AS ({_UNION_BOTH} SELECT * FROM ({_MONTHLY}))
SELECT coalesce(b.THANG_ID, a.THANG_ID) AS THANG_ID,
       b.SO_NGUOI_THAM_GIA AS people_before, a.SO_NGUOI_THAM_GIA AS people_after,
       b.TONG_QUY_LUONG AS total_before, a.TONG_QUY_LUONG AS total_after,
       b.THANG_ID IS NULL OR a.THANG_ID IS NULL
         OR b.SO_NGUOI_THAM_GIA IS DISTINCT FROM a.SO_NGUOI_THAM_GIA
         OR b.SO_DON_VI IS DISTINCT FROM a.SO_DON_VI
         OR b.TONG_QUY_LUONG IS DISTINCT FROM a.TONG_QUY_LUONG
         OR b.LUONG_BINH_QUAN IS DISTINCT FROM a.LUONG_BINH_QUAN
         OR b.SO_NGUOI_LUONG_0 IS DISTINCT FROM a.SO_NGUOI_LUONG_0 AS changed
FROM b FULL OUTER JOIN a ON b.THANG_ID = a.THANG_ID
"""

_TS = r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?') THEN try_cast({c} AS TIMESTAMP) END"

LATE_VERSIONS = _STATE + f"""
, nv AS (SELECT DISTINCT id, so_so_bhxh, created_at FROM insured_versions_next n
         WHERE NOT EXISTS (SELECT 1 FROM insured_versions f WHERE f IS NOT DISTINCT FROM n)),
j AS (SELECT nv.id, nv.so_so_bhxh, nv.created_at, c.id AS current_id, c.created_at AS current_created_at,
             {_TS.format(c="nv.created_at")} AS tn, {_TS.format(c="c.created_at")} AS tc
      FROM nv JOIN cur c ON nv.so_so_bhxh IS NOT DISTINCT FROM c.so_so_bhxh)
SELECT id, so_so_bhxh, created_at, current_id, current_created_at FROM j
WHERE (tc IS NOT NULL AND tn IS NULL) OR tc > tn OR (tc = tn AND current_id > id)
   OR (tc IS NULL AND tn IS NULL AND current_id > id)
"""

SOFT_DELETE_MARKS = f"""
WITH prev AS ({CURRENT_VERSIONS}),
new AS ({MERGED_CURRENT_VERSIONS}),
o AS (SELECT id, min(so_so_bhxh) AS k FROM prev GROUP BY id),
n AS (SELECT id, min(so_so_bhxh) AS k FROM new GROUP BY id)
SELECT coalesce(n.id, o.id) AS id, CASE WHEN n.id IS NOT NULL THEN n.k ELSE o.k END AS so_so_bhxh,
       n.id IS NULL AS is_deleted,
       CASE WHEN n.id IS NULL THEN TIMESTAMP '2027-01-01 00:00:00' END AS deleted_at
FROM o FULL OUTER JOIN n ON o.id = n.id
"""

_LAKE_COUNTS = _STATE + f"""
, rep AS ({_MONTHLY.replace(_STATE, "")}),
checks AS (
  SELECT (SELECT count(*) FROM silver WHERE tu_thang > den_thang) AS period_order,
         (SELECT count(*) FROM (SELECT THANG_ID FROM rep GROUP BY THANG_ID HAVING count(*) > 1)) AS report_grain,
         (SELECT count(*) FROM (SELECT so_so_bhxh FROM cur GROUP BY so_so_bhxh HAVING count(*) > 1)) AS unique_entity,
         (SELECT count(*) FROM silver s WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = s.master_id)) AS no_orphans
)
"""

LAKE_CHECKS = _LAKE_COUNTS + """
SELECT 'period_order' AS "check", period_order AS violations FROM checks
UNION ALL SELECT 'report_grain', report_grain FROM checks
UNION ALL SELECT 'unique_entity', unique_entity FROM checks
UNION ALL SELECT 'no_orphans', no_orphans FROM checks
"""

LAKE_CHECK_SUMMARY = _LAKE_COUNTS + """
SELECT period_order, report_grain, unique_entity, no_orphans,
       period_order + report_grain + unique_entity + no_orphans AS ERROR_ROWS FROM checks
"""

REPORT_MONTH_COPIES = f"SELECT THANG_ID, count(*) AS copies FROM ({_MONTHLY}) GROUP BY THANG_ID HAVING count(*) > 1"

LAYER_ROW_METRICS = _STATE + f"""
SELECT 'SILVER' AS layer, 'masters' AS metric, (SELECT count(*) FROM cur) AS value
UNION ALL SELECT 'SILVER', 'periods', (SELECT count(*) FROM silver)
UNION ALL SELECT 'QUARANTINE', 'periods', (SELECT count(*) FROM classified WHERE _quarantine_reason IS NOT NULL)
UNION ALL SELECT 'GOLD', 'spine_months', (SELECT count(*) FROM ({MONTH_SPINE.replace(_STATE, "")}))
UNION ALL SELECT 'GOLD', 'report_rows', (SELECT count(*) FROM ({_MONTHLY.replace(_STATE, "")}))
"""

HEADER_REQUIREMENTS = """
WITH h AS (SELECT file_name, string_split(content, ',') AS cols FROM extract_files WHERE row_no = 0),
r AS (SELECT file_name, cols,
             CASE WHEN starts_with(file_name, 'qt_master_') THEN ['CREATED_AT', 'ID', 'NLD_ID', 'SO_SO_BHXH']
                  WHEN starts_with(file_name, 'qt_detail_') THEN ['CREATED_AT', 'DEN_THANG', 'ID', 'MASTER_ID',
                       'MA_DON_VI', 'MUC_LUONG', 'NLD_ID', 'TU_THANG']
                  ELSE [] END AS req FROM h)
SELECT file_name, list_sort(list_filter(req, lambda x: NOT list_contains(cols, x))) AS missing,
       len(list_filter(req, lambda x: NOT list_contains(cols, x))) = 0 AS passed
FROM r
"""

STAMPED_VERSIONS = """
SELECT *, 'qt_master.csv' AS source_file, TIMESTAMP '2027-01-01 00:00:00' AS load_time, 'BRONZE' AS layer
FROM insured_versions
"""

REPORT_BY_YEAR_FOLDERS = f"""
SELECT THANG_ID[1:4] AS NAM, * FROM ({UNIT_PARTICIPATION})
"""

LAYER_TABLE_SAMPLES = _STATE + r"""
, qm AS (SELECT * FROM classified WHERE _quarantine_reason IS NOT NULL),
sm AS (SELECT 'silver_masters' AS table_name, id, CAST(nld_id AS VARCHAR) AS nld_id, so_so_bhxh, created_at,
              NULL AS master_id, NULL AS tu_thang, NULL AS den_thang, NULL AS muc_luong
       FROM cur ORDER BY id, nld_id, so_so_bhxh, created_at, thang_bd, thang_kt, tt_tg_bhxh, ma_cd,
                dd_ma_don_vi, dd_ty_le_no_bhxh, nghi_viec, raw_response NULLS FIRST LIMIT 5),
sp AS (SELECT 'silver_periods', id, NULL, NULL, NULL, CAST(master_id AS VARCHAR), tu_thang, den_thang,
              CAST(muc_luong AS VARCHAR) FROM silver
       ORDER BY id, master_id NULLS FIRST, nld_id NULLS FIRST, tu_thang NULLS FIRST, den_thang NULLS FIRST,
                ma_don_vi NULLS FIRST, ten_don_vi NULLS FIRST, loai_dt NULLS FIRST, chuc_danh_cv NULLS FIRST,
                noi_lam_viec NULLS FIRST, muc_luong NULLS FIRST, tyle_bhxh NULLS FIRST, is_bhxh NULLS FIRST,
                ghi_chu NULLS FIRST, created_at NULLS FIRST LIMIT 5),
sq AS (SELECT 'quarantine', id, NULL, NULL, NULL, CAST(master_id AS VARCHAR), _c1, _c2, CAST(_amt AS VARCHAR) FROM qm
       ORDER BY id, master_id NULLS FIRST, nld_id NULLS FIRST, _c1 NULLS FIRST, _c2 NULLS FIRST,
                ma_don_vi NULLS FIRST, ten_don_vi NULLS FIRST, loai_dt NULLS FIRST, chuc_danh_cv NULLS FIRST,
                noi_lam_viec NULLS FIRST, _amt NULLS FIRST, tyle_bhxh NULLS FIRST, is_bhxh NULLS FIRST,
                ghi_chu NULLS FIRST, created_at NULLS FIRST, _raw_tu_thang NULLS FIRST,
                _raw_den_thang NULLS FIRST, _raw_muc_luong NULLS FIRST LIMIT 5)
SELECT * FROM sm UNION ALL SELECT * FROM sp UNION ALL SELECT * FROM sq
"""
