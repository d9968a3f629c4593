"""How far the sources can be trusted: what typing loses, what is missing, how names are spelled, and where stream and batch disagree."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import pad_id, strip_space, to_number, to_whole_int
from panelforge.operators.clean import first_per_key
from panelforge.sources.bronze import NA_TOKENS

MEASURES = ("ano", "taxa_alfabetizacao", "percentual_participacao", "media_portugues")
MEASURE_FAMILIES = ("meta_alfabetizacao_", "proporcao_aluno_nivel_")


def coercion_losses(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and numeric column: cells that are missing, convert to a number, or are lost because they do not.

    ``ano`` must be whole. ``commonest_lost`` is the most frequent lost text as written, of equally frequent ones the first. All
    columns are counted in one pass per table; only distinct lost texts are exchanged.
    """
    def cells(name: str, table: DataFrame) -> DataFrame:
        columns = [c for c in table.columns if c in MEASURES or c.startswith(MEASURE_FAMILIES)]
        pair = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns]))
        return table.select(F.lit(name).alias("table_name"), pair.alias("p")).select("table_name", "p.*")

    number = to_number("cell")
    missing: Column = F.col("cell").isNull() | F.col("cell").isin(NA_TOKENS)
    converted = number.isNotNull() & ((F.col("column_name") != "ano") | (number == F.floor(number)))
    every = reduce(DataFrame.unionByName, [cells(n, t) for n, t in tables.items()])
    kind = F.when(missing, "missing").when(converted, "converted").otherwise("lost").alias("kind")
    found = every.select("table_name", "column_name", kind, "cell").withColumn("cell", F.when(F.col("kind") == "lost", F.col("cell")))
    texts = found.groupBy("table_name", "column_name", "kind", "cell").agg(F.count("*").alias("n"))
    total = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(k)
    commonest = F.min(F.when(F.col("kind") == "lost", F.struct((-F.col("n")).alias("n"), "cell")))["cell"]
    return texts.groupBy("table_name", "column_name").agg(total("missing"), total("converted"), total("lost"), commonest.alias("commonest_lost"))


def newest_first() -> Column:
    """Sort key of conformed events: the latest, then that with the smallest id, then the lowest rate; nulls last."""
    return F.struct(F.col("event_ts").isNull().alias("a"), (-F.unix_micros("event_ts")).alias("b"), F.col("event_id").isNull().alias("c"), F.col("event_id").alias("d"),
                    F.col("literacy_rate").isNull().alias("e"), F.col("literacy_rate").alias("rate"))


def newest_events(events: DataFrame) -> DataFrame:
    """One conformed event per municipality and year, the first by ``newest_first``."""
    known = events.where("municipality_id is not null and year is not null")
    return known.groupBy("municipality_id", "year").agg(F.min(newest_first()).alias("w")).select("municipality_id", "year", F.col("w.rate").alias("literacy_rate"))


def source_reconciliation(indicator: DataFrame, events: DataFrame) -> DataFrame:
    """Per year: keys that only the batch extract, only the stream or both have, and how far their rates differ.

    Of several rows of a key the first batch row and the newest event count, so repeated deliveries change nothing. Rates are compared
    where both are known and within 0 to 100; differences are stream minus batch.
    """
    known = indicator.where("municipality_id is not null and year is not null").select("line_no", "municipality_id", "year", "literacy_rate")
    batch = first_per_key(known, ["municipality_id", "year"]).select("municipality_id", "year", F.struct("literacy_rate").alias("batch"))
    stream = newest_events(events).select("municipality_id", "year", F.struct("literacy_rate").alias("stream"))
    rates = [F.col(f"{s}.literacy_rate") for s in ("stream", "batch")]
    difference = F.when(rates[0].between(0, 100) & rates[1].between(0, 100), rates[0] - rates[1])
    has = [F.col(s).isNotNull() for s in ("batch", "stream")]
    return (batch.join(stream, ["municipality_id", "year"], "full_outer").groupBy("year")
            .agg(F.count_if(has[0] & ~has[1]).alias("batch_only"), F.count_if(~has[0] & has[1]).alias("stream_only"), F.count_if(has[0] & has[1]).alias("both"),
                 F.count(difference).alias("compared"), F.avg(difference).alias("mean_difference"), F.avg(F.abs(difference)).alias("mean_abs_difference"),
                 F.max(F.abs(difference)).alias("max_abs_difference")))


@F.arrow_udf(T.StringType())
def folded(values: pa.Array) -> pa.Array:
    """Text without accents, case and punctuation: only letters and digits, in words parted by single spaces."""
    def fold(value: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", value) if not unicodedata.category(c).startswith("M")).lower()
        return " ".join("".join(c if c.isalnum() else " " for c in plain).split())

    return pa.array([None if v is None else fold(v) for v in values.to_pylist()], pa.string())


def name_variants(directory: DataFrame, state_list: DataFrame, panel: DataFrame) -> DataFrame:
    """How regions and state names are spelled, and the literacy rate per spelling and per folded name.

    ``directory`` and ``state_list`` hold ``region`` and ``state_name`` as written. There is a row per attribute and spelling in
    either of them. Each source is reduced to its distinct spellings before names are folded.
    """
    def spelled(source: DataFrame, *totals: Column) -> DataFrame:
        both = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in ("region", "state_name")]))
        return source.withColumn("p", both).groupBy("p.attribute", "p.value").agg(*totals).where("value is not null")

    rates = spelled(panel, F.count("*").alias("rows"), F.sum("literacy_rate").alias("total")).withColumn("folded", folded("value"))
    by_name = rates.groupBy("attribute", "folded").agg(F.sum("rows").alias("folded_rows"), (F.sum("total") / F.sum("rows")).alias("folded_mean_rate"))
    known = (spelled(directory, F.count("*").alias("directory_rows")).join(spelled(state_list, F.count("*").alias("state_list_rows")), ["attribute", "value"], "full_outer")
             .withColumn("folded", folded("value")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (known.join(rates.drop("folded"), ["attribute", "value"], "left").join(by_name, ["attribute", "folded"], "left")
            .select("attribute", "value", "folded", count("directory_rows"), count("state_list_rows"), count("rows"), (F.col("total") / F.col("rows")).alias("mean_rate"),
                    count("folded_rows"), "folded_mean_rate"))


def missing_results(municipalities: DataFrame, tagged: DataFrame, indicator: DataFrame, network: str = "3") -> DataFrame:
    """Municipalities without a result in a year of the panel, and why.

    ``tagged`` is the merged panel with the ``reject_reason`` of dropped rows, ``indicator`` the raw extract. The reason is that of the
    dropped row; ``other_network`` if only other networks than ``network`` were measured; else ``not_measured``.
    """
    years = tagged.where("reject_reason is null").agg(F.collect_set("year").alias("years"))
    wanted = municipalities.where("municipality_id is not null").withColumn("years", years.scalar()).withColumn("year", F.explode("years")).drop("years")
    found = tagged.select("municipality_id", "year", F.struct("reject_reason").alias("found"))
    elsewhere = (indicator.where(~F.coalesce(strip_space("rede") == network, F.lit(False)))
                 .select(pad_id("id_municipio").alias("municipality_id"), to_whole_int("ano").alias("year"), F.lit("other_network").alias("elsewhere")).distinct())
    return (wanted.join(found, ["municipality_id", "year"], "left").where("found is null or found.reject_reason is not null")
            .join(elsewhere, ["municipality_id", "year"], "left")
            .select("municipality_id", "year", "municipality_name", "state_code", "region",
                    F.coalesce("found.reject_reason", "elsewhere", F.lit("not_measured")).alias("reason")))
