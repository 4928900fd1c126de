"""Reads the JSON responses of the source system into the declared master and detail columns.

Each value is read on its own: one that is missing or of another type is NULL and costs no other
value. Numbers may come as text and months as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.session import join_path, work_folder
from spanlake.sources.tables import read_table

MONTH = "month"
# Declared columns; those that begin with dd_ lie in an object of their own.
MASTER_COLUMNS = {
    "nld_id": "bigint", "so_so_bhxh": "string", "thang_bd": MONTH, "thang_kt": MONTH, "tt_tg_bhxh": "string",
    "nam_tg_bhxh": "int", "thang_tg_bhxh": "int", "nghi_viec": "tinyint", "ma_cd": "string", "dd_ma_don_vi": "string",
    "dd_thang_dong_den_xh": MONTH, "dd_ty_le_no_bhxh": "decimal(10,4)",
}
DETAIL_COLUMNS = {
    "tu_thang": MONTH, "den_thang": MONTH, "ma_don_vi": "string", "ten_don_vi": "string", "loai_dt": "string",
    "chuc_danh_cv": "string", "noi_lam_viec": "string", "muc_luong": "decimal(19,4)", "tyle_bhxh": "decimal(10,4)",
    "is_bhxh": "tinyint", "ghi_chu": "string",
}


def json_path(column: str) -> str:
    """Where the value of a column lies: the name in camel case."""
    group, name = ("thangDongDen.", column[3:]) if column.startswith("dd_") else ("", column)
    first, *rest = name.split("_")
    return "$." + group + first + "".join(w.capitalize() for w in rest)


def typed_value(holder: Column, column: str, kind: str) -> Column:
    """The value of ``column`` in ``holder`` (a variant), NULL unless it is of its type."""
    value = F.try_variant_get(holder, json_path(column), "variant")
    found, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    if kind == "string":
        return F.when(found == "STRING", text)
    if kind == MONTH:
        return F.when(found.isin("STRING", "BIGINT"), text)
    number = F.when(found.isin("STRING", "BIGINT", "DOUBLE") | found.startswith("DECIMAL"), F.trim(text))
    if kind.startswith("decimal"):
        return number.try_cast(kind)
    exact = number.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast(kind))


def read_payloads(responses: DataFrame, text: str = "raw_response") -> DataFrame:
    """``responses`` with the master columns and ``periods`` (one struct each), and ``readable``.

    A response is readable if it is one complete JSON object with an object ``data``. Others have NULLs.
    Periods that are no list count as none; an entry of the list that is no object has NULL columns.
    """
    # Parsing stops after the first value; as the only entry of a list it must be all there is.
    listed = F.when(F.rtrim(F.col(text), F.lit(" \t\r\n")).endswith("}"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    data = F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0].data", "variant"))
    whole = responses.withColumn("_data", data)
    whole = whole.withColumn("readable", F.coalesce(F.schema_of_variant("_data").startswith("OBJECT"), F.lit(False)))
    details = F.try_variant_get("_data", "$.listDetails", "array<variant>")
    periods = F.transform(details, lambda p: F.struct(*[typed_value(p, c, t).alias(c) for c, t in DETAIL_COLUMNS.items()]))
    return whole.select(*responses.columns, *[typed_value(F.col("_data"), c, t).alias(c) for c, t in MASTER_COLUMNS.items()],
                        periods.alias("periods"), "readable")


def store_payloads(responses: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Writes ``master`` (a row for each readable response), ``detail`` (for each period) and ``quarantine``.

    ``response_no`` links a response to its periods, as ids may repeat. The quarantine keeps the text.
    """
    spark, path = responses.sparkSession, join_path(root, "parsed")
    parsed = read_payloads(responses).withColumn("response_no", F.monotonically_increasing_id())
    parsed.write.parquet(path)
    parsed = spark.read.schema(parsed.schema).parquet(path)
    readable = parsed.where("readable")
    tables = {
        "master": readable.select("response_no", "id", "created_at", *MASTER_COLUMNS),
        "detail": readable.select("response_no", "id", F.posexplode("periods").alias("position", "_p")).select(
            "response_no", "id", (F.col("position") + 1).alias("position"), "_p.*"),
        "quarantine": parsed.where("NOT readable").select(*responses.columns),
    }
    for name, df in tables.items():
        df.write.parquet(join_path(root, name))
    return tuple(spark.read.schema(df.schema).parquet(join_path(root, name)) for name, df in tables.items())


def flattened_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored responses with their periods side by side; one row for a response without periods."""
    master, detail, _ = store_payloads(read_table(spark, source_dir, "insured_payloads"), work_folder(spark, "payloads"))
    return master.join(detail.drop("id"), "response_no", "left").select("id", *MASTER_COLUMNS, "position", *DETAIL_COLUMNS)
