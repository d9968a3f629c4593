"""Names and types of the conformed tables.

The panel is *entity x period*: one row per municipality and year, with a
measured rate, its valid range, a municipality -> state -> region
hierarchy and yearly target schedules at three levels.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "municipality_id"
PERIOD = "year"
RATE = "literacy_rate"
RATE_RANGE = (0.0, 100.0)
TARGET_YEARS = list(range(2024, 2031))
LEVELS = ["municipality", "state", "national"]
LEVEL_COLS = [f"proficiency_level_{i}_ratio" for i in range(9)]
REGIONS = ["Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul"]

# The closed set of 27 Brazilian state codes (26 states and the Federal
# District), alphabetical.
VALID_STATES = [
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
]

MEASURE_COLS = [RATE, "avg_portuguese_score", "source"] + LEVEL_COLS
INDICATOR_COLS = [ENTITY, PERIOD, RATE, "avg_portuguese_score", "source"] + LEVEL_COLS


def target_cols(level: str) -> list[str]:
    return [f"{level}_target_literacy_{y}" for y in TARGET_YEARS]


def target_block(level: str) -> list[str]:
    """Base rate, participation and the yearly schedule of one level."""
    cols = [f"{level}_target_base_rate", f"{level}_target_participation_rate"]
    if level == "municipality":
        cols.append("municipality_target_literacy_level")
    return cols + target_cols(level)


SILVER_COLS = (
    INDICATOR_COLS
    + ["municipality_name", "state_code", "state_name", "region"]
    + target_block("municipality")
    + target_block("state")
    + target_block("national")
    + ["state_indicator_literacy_rate"]
)

_STRING_COLS = {
    ENTITY, "source", "municipality_name", "state_code", "state_name", "region",
    "municipality_target_literacy_level",
}


def silver_type(name: str) -> T.DataType:
    if name in _STRING_COLS:
        return T.StringType()
    if name == PERIOD:
        return T.IntegerType()
    return T.DoubleType()


SILVER_SCHEMA = T.StructType([T.StructField(c, silver_type(c), True) for c in SILVER_COLS])

# Bronze extracts: every value text, plus the row's position in its file.
BRONZE_COLUMNS = {
    "state_codes": ["sigla", "nome", "regiao"],
    "municipality_directory": ["id_municipio", "sigla_uf", "nome", "nome_uf", "nome_regiao"],
    "national_targets": ["ano", "taxa_alfabetizacao", "percentual_participacao"]
    + [f"meta_alfabetizacao_{y}" for y in TARGET_YEARS],
    "state_targets": ["sigla_uf", "ano", "taxa_alfabetizacao", "percentual_participacao"]
    + [f"meta_alfabetizacao_{y}" for y in TARGET_YEARS],
    "municipality_targets": ["id_municipio", "ano", "taxa_alfabetizacao", "percentual_participacao",
                             "nivel_alfabetizacao"] + [f"meta_alfabetizacao_{y}" for y in TARGET_YEARS],
    "literacy_indicator": ["ano", "id_municipio", "serie", "rede", "taxa_alfabetizacao", "media_portugues"]
    + [f"proporcao_aluno_nivel_{i}" for i in range(9)],
    "state_literacy_indicator": ["ano", "sigla_uf", "serie", "rede", "taxa_alfabetizacao", "media_portugues"],
}


def bronze_schema(table: str) -> T.StructType:
    fields = [T.StructField("line_no", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in BRONZE_COLUMNS[table]]
    return T.StructType(fields)


STREAM_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.StringType(), False),
    T.StructField("shard_id", T.StringType(), False),
    T.StructField("partition_key", T.StringType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("data", T.StringType(), False),
])

EVENT_FIELDS = ["event_id", "municipality_id", "state_code", "year", "literacy_percentage", "source",
                "event_timestamp"]
