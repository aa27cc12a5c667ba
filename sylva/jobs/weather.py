"""Statistics over the weather observations behind the play_baseball trees.

Attributes are taken raw: case and spaces matter, and NULL is its own value
or class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.functions import sql_fragments as Q
from sylva.jobs.trees import WEATHER_ATTRIBUTES, WEATHER_TARGET
from sylva.operators import quality as Qu
from sylva.operators import stats as S
from sylva.sources.tables import read_domains, read_weather


def weather_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target entropy, conditional entropy and gain of each weather attribute."""
    g = S.information_gain(read_weather(spark, data_dir), WEATHER_ATTRIBUTES, WEATHER_TARGET)
    return g.select("attribute", "position", "target_entropy", "conditional_entropy", "gain")


def infer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute's distinct non-NULL raw values, ranked by code point."""
    return Qu.infer_domains(read_weather(spark, data_dir), WEATHER_ATTRIBUTES)


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values (NULL included) that no declared branch accepts."""
    return Qu.unseen_values(read_weather(spark, data_dir), WEATHER_ATTRIBUTES, read_domains(spark, data_dir, "weather"))


# -- reference SQL (DuckDB, tables as views under their names) ----------------

_ATTRS = ["outlook", "temperature", "humidity", "wind"]
WEATHER_INFORMATION_GAIN_SQL = (
    f"WITH {Q.gains_sql('', _ATTRS, 'weather_days', 'play_baseball')} "
    "SELECT attribute, position, target_entropy, conditional_entropy, gain FROM gains"
)
_VALUES = " UNION ALL ".join(f"SELECT '{a}' AS attribute, {a} AS value FROM weather_days" for a in _ATTRS)
INFER_DOMAINS_SQL = (
    f"WITH v AS ({_VALUES}), c AS (SELECT attribute, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY ALL) "
    "SELECT attribute, value, CAST(row_number() OVER (PARTITION BY attribute ORDER BY value) - 1 AS INTEGER) "
    "AS position, n_rows FROM c"
)
UNSEEN_VALUE_REPORT_SQL = (
    f"WITH v AS ({_VALUES}) SELECT attribute, value, count(*) AS n_rows FROM v "
    "WHERE value IS NULL OR NOT EXISTS (SELECT 1 FROM feature_domains d WHERE d.dataset = 'weather' "
    "AND d.attribute = v.attribute AND d.value = v.value) GROUP BY ALL"
)
