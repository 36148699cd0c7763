"""Declared schemas of the inputs and outputs, and the cast applied on entry.

Column names follow the source systems and are kept in every published table:
*venda* sale, *funcionario*/*usuario* seller, *categoria* category, *nome* name.
Money is ``decimal(10,2)``; ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)

VENDA = T.StructType([
    T.StructField("id_venda", T.LongType()),
    T.StructField("id_funcionario", T.LongType()),
    T.StructField("id_categoria", T.LongType()),
    T.StructField("data_venda", T.DateType()),
    T.StructField("venda", MONEY),
])

VENDA_SNAPSHOT = T.StructType([T.StructField("run_date", T.DateType())] + VENDA.fields)

USUARIO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
])

CATEGORIA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nome_categoria", T.StringType()),
])

USUARIO_RESPOSTA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

USUARIO_JSON = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("line", T.StringType()),
])

SALE_COLUMNS = [f.name for f in VENDA.fields]

INPUT_SCHEMAS = {
    "venda": VENDA,
    "venda_snapshot": VENDA_SNAPSHOT,
    "usuario": USUARIO,
    "categoria": CATEGORIA,
    "usuario_resposta": USUARIO_RESPOSTA,
    "usuario_json": USUARIO_JSON,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Dates arriving as timestamps are truncated to the day; a value that cannot
    be cast raises (ANSI mode), except dates, which become NULL.
    """
    cols = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"input lacks column {field.name!r}; has {sorted(present)}")
        col = F.col(field.name)
        if present[field.name] != field.dataType:
            if isinstance(field.dataType, T.DateType):
                col = col.try_cast(field.dataType)
            else:
                col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


# Constraints the serving schema declares for the seven mart tables: primary
# key, NOT NULL columns, and bounded types (decimal(10,2) or varchar(n)).
MART_PRIMARY_KEYS = {
    "fato_venda": "id_venda",
    "dim_data": "id_data",
    "dim_usuario": "id_usuario",
    "dim_categoria": "id_categoria",
    "total_vendas_por_usuario": "id",
    "quantidade_vendas_por_categoria": "id",
    "media_vendas_por_categoria": "id",
}

MART_NOT_NULL = [
    ("total_vendas_por_usuario", "nome"),
    ("total_vendas_por_usuario", "total_vendas"),
    ("quantidade_vendas_por_categoria", "nome_categoria"),
    ("quantidade_vendas_por_categoria", "quantidade_vendas"),
    ("media_vendas_por_categoria", "nome_categoria"),
    ("media_vendas_por_categoria", "media_vendas"),
]

# (table, column, kind, bound): "decimal" bounds are (precision, scale), "text"
# bounds are the varchar length in characters.
MART_TYPE_BOUNDS = [
    ("fato_venda", "valor_venda", "decimal", (10, 2)),
    ("total_vendas_por_usuario", "total_vendas", "decimal", (10, 2)),
    ("media_vendas_por_categoria", "media_vendas", "decimal", (10, 2)),
    ("dim_usuario", "nome", "text", 100),
    ("dim_categoria", "nome_categoria", "text", 50),
    ("total_vendas_por_usuario", "nome", "text", 100),
    ("quantidade_vendas_por_categoria", "nome_categoria", "text", 100),
    ("media_vendas_por_categoria", "nome_categoria", "text", 100),
]

# Names of the mart tables in the serving database.
SERVING_NAMES = {
    "fato_venda": "fato_vendas",
    "dim_categoria": "dim_categorias",
    "dim_usuario": "dim_usuarios",
    "dim_data": "dim_data",
    "total_vendas_por_usuario": "total_vendas_por_usuario",
    "quantidade_vendas_por_categoria": "quantidade_vendas_por_categoria",
    "media_vendas_por_categoria": "media_vendas_por_categoria",
}

MART_TABLES = list(MART_PRIMARY_KEYS)
