"""Company master: current attributes, sector groups and commercial zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.functions.text import unaccent


def latest_company(companies: DataFrame) -> DataFrame:
    """One row per trimmed tax id: the newest attributes (ties: greatest
    department with nulls last, then greatest name)."""
    c = companies.withColumn("tax_id", F.trim("tax_id"))
    w = Window.partitionBy("tax_id").orderBy(F.col("updated_at").desc(),
                                             F.col("department").desc_nulls_last(),
                                             F.col("name").desc())
    return c.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# Sector rules, strongest first: a keyword in the unaccented, lower-cased sector text names the group.
SECTOR_RULES = [
    ("comerciante", "comercio"),
    ("comercio", "comercio"),
    ("manufactura", "manufactura"),
    ("construccion", "construccion"),
    ("dependiente", "dependiente"),
    ("extraccion de petroleo y minerales", "extraccion de petroleo y minerales"),
    ("otros servicios", "otros_servicios"),
    ("agricultura", "agricultura (produccion agricola)"),
    ("electricidad y agua", "electricidad y agua"),
    ("administracion publica y defensa", "administracion publica y defensa"),
    ("agroindustria", "agricultura (produccion agricola)"),
    ("mineria", "extraccion de petroleo y minerales"),
    ("energia", "electricidad y agua"),
    ("pesca", "pesca"),
    ("transporte", "transporte"),
    ("salud", "salud"),
    ("educacion", "educacion"),
    ("servicios financieros", "servicios financieros"),
    ("tecnologia", "tecnologia"),
]
NO_SECTOR = "no_hay_informacion"
# Whole sector texts that mean "no information".
NO_SECTOR_TEXT = ["0", "sin detalle", ""]
# Group of texts that no rule knows: they call for a new rule.
UNKNOWN_SECTOR = "por_clasificar"


def plain_text(c) -> F.Column:
    return F.lower(unaccent(F.trim(c)))


def with_sector_group(companies: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``companies`` with ``sector_group`` and ``sector_rule``, the keyword that decided it.

    ``rules`` has ``rank``, ``keyword`` and ``sector_group``; the smallest rank wins.  Only the distinct sector
    texts are held against the rules."""
    if rules is None:
        rules = companies.sparkSession.createDataFrame([(i, *rule) for i, rule in enumerate(SECTOR_RULES)],
                                                       "rank int, keyword string, sector_group string")
    text = plain_text("sector")
    texts = companies.select(text.alias("_text")).where(F.col("_text").isNotNull() & ~F.col("_text").isin(*NO_SECTOR_TEXT)).distinct()
    decided = (texts.join(rules, F.col("_text").contains(F.col("keyword")), "left").groupBy("_text")
               .agg(F.min_by(F.struct("sector_group", "keyword"), "rank").alias("_rule"), F.lit(True).alias("_told")))
    return companies.withColumn("_text", text).join(decided, "_text", "left").select(
        *[F.col(c) for c in companies.columns],
        F.coalesce("_rule.sector_group", F.when(F.col("_told"), UNKNOWN_SECTOR).otherwise(NO_SECTOR)).alias("sector_group"),
        F.col("_rule.keyword").alias("sector_rule"))


def classify_sector(companies: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Sector group of each company's current row."""
    return with_sector_group(latest_company(companies), rules).select("tax_id", "name", "sector", "sector_group", "sector_rule")


# Districts of the Lima department that form Metropolitan Lima.
LIMA_METRO_DISTRICTS = [
    "san isidro", "la molina", "santiago de surco", "miraflores", "san borja", "barranco",
    "cercado de lima", "breña", "la victoria", "rimac", "san luis", "lima", "san juan de lurigancho",
    "santa anita", "ate", "el agustino", "chaclacayo", "cieneguilla", "lurigancho chosica",
    "jesus maria", "lince", "surquillo", "pueblo libre", "san miguel", "magdalena del mar",
    "los olivos", "carabayllo", "comas", "independencia", "san martin de porres", "santa rosa",
    "puente piedra", "ancon", "san juan de miraflores", "villa maria del triunfo", "pucusana",
    "villa el salvador", "chorrillos", "san bartolo", "punta hermosa", "punta negra", "santa maria",
    "santa maria del mar", "lurin", "pachacamac",
]
# Districts of the constitutional province of Callao.
CALLAO_DISTRICTS = ["callao", "bellavista", "la perla", "carmen de la legua", "mi peru", "ventanilla",
                    "la punta"]


def zone_rules(spark: SparkSession) -> DataFrame:
    """Zones of the Lima department's districts: ``district`` (plain text) and ``zone``."""
    rows = [(d, zone) for zone, districts in (("LIMA METROPOLITANA", LIMA_METRO_DISTRICTS), ("CALLAO", CALLAO_DISTRICTS)) for d in districts]
    return spark.createDataFrame(rows, "district string, zone string").select(plain_text("district").alias("district"), "zone")


def with_zone(places: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``places`` with ``zone`` from ``department`` and ``district``, whatever their accents and case: Metropolitan
    Lima, Callao, the rest of Lima, else the department itself."""
    rules = zone_rules(places.sparkSession) if rules is None else rules
    department = plain_text("department")
    in_lima = F.when(department == "lima", plain_text("district"))
    return (places.withColumn("_district", in_lima)
            .join(rules.select(F.col("district").alias("_district"), F.col("zone").alias("_zone")), "_district", "left")
            .withColumn("zone", F.when(department == "callao", "CALLAO").when(
                department == "lima", F.coalesce("_zone", F.lit("LIMA PROVINCIA"))).otherwise(F.col("department")))
            .drop("_district", "_zone"))


def assign_zone(parties: DataFrame, key: str, sources: list[DataFrame]) -> DataFrame:
    """Zone of each party: every location field is taken from the first
    source (in rank order) that has it; sources hold ``tax_id``,
    ``department``, ``province`` and ``district``, one row per tax id."""
    out = parties
    fields = ["department", "province", "district"]
    for i, s in enumerate(sources):
        out = out.join(s.select(F.col("tax_id").alias(key), *[F.col(f).alias(f"_{f}{i}") for f in fields]),
                       key, "left")
    for f in fields:
        out = out.withColumn(f, F.coalesce(*[F.col(f"_{f}{i}") for i in range(len(sources))]))
    out = out.drop(*[f"_{f}{i}" for f in fields for i in range(len(sources))])
    return with_zone(out)
