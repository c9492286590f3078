"""Data-quality jobs over the raw tables: keys, domains, required columns and references.

Each job returns a report; the checks themselves are the generic audits in
``dimforge.operators.quality``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimforge.operators import quality as q
from dimforge.plans._common import table
from dimforge.session import new_table_path
from dimforge.sources import writers as w
from dimforge.sources.readers import conform_schema

# Declared domains of enumerated columns.
START_POSITIONS = ["F", "C", "G"]
GAME_STATUSES = ["Final"]
MEDAL_CLASSIFICATIONS = ["Streak", "MultiTakedown", "Style", "Weapon", "Objective", "Vehicle", "Support",
                         "Round"]


def enum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared domains, with their row counts."""
    return q.enum_report({
        ("game_details", "start_position"): (table(spark, data_dir, "game_details"), START_POSITIONS),
        ("games", "game_status_text"): (table(spark, data_dir, "games"), GAME_STATUSES),
        ("medals", "classification"): (table(spark, data_dir, "medals"), MEDAL_CLASSIFICATIONS),
    })


REQUIRED_COLUMNS = {
    "player_seasons": ["player_name", "season"],
    "games": ["game_id"],
    "web_events": ["url", "host", "event_time"],
    "devices": ["device_id", "browser_type", "os_type", "device_type"],
}


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of required columns, one pass per table."""
    return q.union_reports([q.check_not_null(table(spark, data_dir, t), cols, t)
                            for t, cols in REQUIRED_COLUMNS.items()])


RELATIONS = [
    ("web_events", "device_id", "devices", "device_id"),
    ("game_details", "game_id", "games", "game_id"),
    ("game_details", "team_id", "teams", "team_id"),
    ("matches", "mapid", "maps", "mapid"),
    ("match_details", "match_id", "matches", "match_id"),
    ("medals_matches_players", "medal_id", "medals", "medal_id"),
]


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows and values per declared reference, one row per relation."""
    return q.union_reports([
        q.check_foreign_key(table(spark, data_dir, c), cc, table(spark, data_dir, p), pc, f"{c}.{cc}", f"{p}.{pc}")
        for c, cc, p, pc in RELATIONS])


WEB_KEYS = {
    "devices": ["device_id"], "matches": ["match_id"], "match_details": ["match_id", "player_gamertag"],
    "medals_matches_players": ["match_id", "player_gamertag", "medal_id"], "maps": ["mapid"],
    "medals": ["medal_id"], "actor_films": ["actorid", "filmid"],
}


def web_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key audit of web, device, match and film tables, with exact repeated rows."""
    return q.union_reports([q.check_primary_key(table(spark, data_dir, t), k, t, exact_repeats=True)
                            for t, k in WEB_KEYS.items()])


# Declared record type of the device registry.
DEVICES_SCHEMA = StructType(
    [StructField("device_id", LongType()), StructField("browser_type", StringType())]
    + [StructField(f"browser_version_{p}", LongType()) for p in ("major", "minor", "patch")]
    + [StructField("device_type", StringType())]
    + [StructField(f"device_version_{p}", LongType()) for p in ("major", "minor", "patch")]
    + [StructField("os_type", StringType())]
    + [StructField(f"os_version_{p}", LongType()) for p in ("major", "minor", "patch")])
DEVICE_REQUIRED = ["device_id", "browser_type", "os_type", "device_type"]


def devices_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the device feed to its record type, quarantine rows missing a required
    field and write each distinct valid row once."""
    valid, rejected = conform_schema(table(spark, data_dir, "devices"), DEVICES_SCHEMA, DEVICE_REQUIRED)
    w.overwrite_table(rejected, new_table_path(spark, "devices_quarantine"))
    path = new_table_path(spark, "devices_conformed")
    w.overwrite_table(valid.distinct(), path)
    return w.read_written(spark, path, [f.name for f in DEVICES_SCHEMA.fields])


# Independent statements of the results, DuckDB dialect, raw tables as views.

ENUM_CHECK_SQL = """
SELECT 'game_details' AS table_name, 'start_position' AS column_name, start_position AS value, count(*) AS rows
FROM game_details WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G') GROUP BY 3
UNION ALL
SELECT 'games', 'game_status_text', game_status_text, count(*) FROM games
WHERE game_status_text IS NOT NULL AND game_status_text NOT IN ('Final') GROUP BY 3
UNION ALL
SELECT 'medals', 'classification', classification, count(*) FROM medals
WHERE classification IS NOT NULL AND classification NOT IN
  ('Streak', 'MultiTakedown', 'Style', 'Weapon', 'Objective', 'Vehicle', 'Support', 'Round') GROUP BY 3
"""

NOT_NULL_CHECK_SQL = """
SELECT 'player_seasons' AS table_name, 'player_name' AS column_name, count(*) FILTER (WHERE player_name IS NULL) AS null_rows, count(*) AS rows FROM player_seasons
UNION ALL SELECT 'player_seasons', 'season', count(*) FILTER (WHERE season IS NULL), count(*) FROM player_seasons
UNION ALL SELECT 'games', 'game_id', count(*) FILTER (WHERE game_id IS NULL), count(*) FROM games
UNION ALL SELECT 'web_events', 'url', count(*) FILTER (WHERE url IS NULL), count(*) FROM web_events
UNION ALL SELECT 'web_events', 'host', count(*) FILTER (WHERE host IS NULL), count(*) FROM web_events
UNION ALL SELECT 'web_events', 'event_time', count(*) FILTER (WHERE event_time IS NULL), count(*) FROM web_events
UNION ALL SELECT 'devices', 'device_id', count(*) FILTER (WHERE device_id IS NULL), count(*) FROM devices
UNION ALL SELECT 'devices', 'browser_type', count(*) FILTER (WHERE browser_type IS NULL), count(*) FROM devices
UNION ALL SELECT 'devices', 'os_type', count(*) FILTER (WHERE os_type IS NULL), count(*) FROM devices
UNION ALL SELECT 'devices', 'device_type', count(*) FILTER (WHERE device_type IS NULL), count(*) FROM devices
"""

_FK = """SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS orphan_rows, count(DISTINCT {cc}) AS orphan_values
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(_FK.format(c=c, cc=cc, p=p, pc=pc) for c, cc, p, pc in RELATIONS)

_WK = """SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM {t} WHERE {nulls}) AS BIGINT) AS null_key_rows,
  CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE NOT ({nulls}) GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
  CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS exact_repeat_rows"""

WEB_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    _WK.format(t=t, k=", ".join(k), nulls=" OR ".join(f"{c} IS NULL" for c in k)) for t, k in WEB_KEYS.items())

DEVICES_CONFORM_SCHEMA_SQL = """
SELECT DISTINCT device_id, browser_type, browser_version_major, browser_version_minor, browser_version_patch,
       device_type, device_version_major, device_version_minor, device_version_patch, os_type,
       os_version_major, os_version_minor, os_version_patch
FROM devices WHERE device_id IS NOT NULL AND browser_type IS NOT NULL AND os_type IS NOT NULL AND device_type IS NOT NULL
"""
