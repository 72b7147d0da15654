"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL restates each job's result independently of the Spark
code, for tests.  Views carry the table names (``tracking``,
``topic_messages``, ``hourly_facts``, ...) and the session time zone is UTC.
"""

from __future__ import annotations

COUNTED_SQL = "('click', 'conversion', 'qualified', 'unqualified')"
DEFAULT_MARK_SQL = "TIMESTAMP '1998-01-01 00:00:00'"


def strict_time(col: str) -> str:
    """Loader read of a time text: whole text, optional 1-3 digit fraction, real dates only."""
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,3}})?') "
            f"THEN TRY_CAST({col} AS TIMESTAMP) END")


def utc(col: str) -> str:
    """A stored instant as UTC wall-clock time, whatever the session's time zone."""
    return f"timezone('UTC', {col})"


def iso_time(col: str) -> str:
    """ISO-8601 read of a time text in UTC, outer spaces ignored; texts with a zone go through an instant."""
    t = f"trim({col})"
    pattern = ("\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}(:?\\d{2})?)?)?")
    zoned = "\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}(:?\\d{2})?)$"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN "
            f"CASE WHEN regexp_matches({t}, '{zoned}') THEN {utc(f'TRY_CAST({t} AS TIMESTAMPTZ)')} "
            f"ELSE TRY_CAST({t} AS TIMESTAMP) END END")


def int_text(col: str) -> str:
    t = f"trim({col})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?\\d+') THEN TRY_CAST({t} AS INTEGER) END"


def decimal_text(col: str) -> str:
    t = f"trim({col})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN TRY_CAST({t} AS DOUBLE) END"


def _json_int(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{field}') AS INTEGER) END AS {field}")


def _json_text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END AS {field}"


# Topic messages decoded: one row per message with the eight typed fields
# (null when missing or of the wrong type, all null when not a JSON object).
DECODED_MESSAGES = f"""
messages_text AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM topic_messages),
messages_obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM messages_text),
messages AS (
    SELECT partition, "offset", timezone('UTC', "timestamp") AS arrival, key, value, j,
           {_json_text('ts')}, {_json_int('job_id')}, {_json_text('custom_track')},
           CASE WHEN json_type(j, '$.bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(j, '$.bid') AS DOUBLE) END AS bid,
           {_json_int('campaign_id')}, {_json_int('group_id')}, {_json_int('publisher_id')}
    FROM messages_obj),
message_events AS (
    SELECT *, {strict_time('ts')} AS event_time FROM messages)"""

TRACKING_EVENTS = f"""
tracking_events AS (
    SELECT *, {strict_time('ts')} AS event_time, CAST(bid AS DOUBLE) AS bid_d FROM tracking)"""

STORE_MARK = """
store_mark AS (
    SELECT coalesce(max(timezone('UTC', updated_at)), TIMESTAMP '1998-01-01 00:00:00') AS mark FROM hourly_facts)"""

JOB_COMPANY = f"""
job_company AS (
    SELECT CAST(id AS INTEGER) AS job_id, {int_text('company_id')} AS company_id FROM job)"""


def fact_batch(events: str, mark: str) -> str:
    """CTEs ending in ``facts``: the fact rows of one load over ``events`` (with ``event_time``,
    ``job_id``, ``custom_track``, double ``bid`` and ids) after ``mark``.

    The funnel is four per-type aggregates joined by three full outer joins,
    independent of the single-pass aggregate the Spark code uses.
    """
    keys = "job_id, d, h, p, ca, g"
    on = " AND ".join(f"x.{k} = y.{k}" for k in ("job_id", "d", "h", "p", "ca", "g"))

    def per_type(name: str, measures: str, where: str) -> str:
        return f"""
{name} AS (
    SELECT {keys}, {measures} FROM counted WHERE custom_track = '{where}' GROUP BY {keys})"""

    def join(left: str, right: str, cols: str) -> str:
        keysel = ", ".join(f"coalesce(x.{k}, y.{k}) AS {k}" for k in ("job_id", "d", "h", "p", "ca", "g"))
        return f"SELECT {keysel}, {cols} FROM {left} x FULL OUTER JOIN {right} y ON {on}"

    return f"""
batch AS (
    SELECT * FROM {events} WHERE event_time IS NOT NULL AND event_time > {mark} AND job_id IS NOT NULL),
batch_stamp AS (SELECT max(event_time) AS updated_at FROM batch),
counted AS (
    SELECT job_id, CAST(event_time AS DATE) AS d, hour(event_time) AS h, coalesce(publisher_id, 0) AS p,
           coalesce(campaign_id, 0) AS ca, coalesce(group_id, 0) AS g, custom_track, coalesce(bid, 0) AS bid
    FROM batch WHERE custom_track IN {COUNTED_SQL}),
{per_type('t_click', 'count(*) AS clicks, sum(bid) AS spend', 'click').strip()},
{per_type('t_conv', 'count(*) AS conversions', 'conversion').strip()},
{per_type('t_qual', 'count(*) AS qualified', 'qualified').strip()},
{per_type('t_unq', 'count(*) AS unqualified', 'unqualified').strip()},
j1 AS ({join('t_click', 't_conv', 'x.clicks, x.spend, y.conversions')}),
j2 AS ({join('j1', 't_qual', 'x.clicks, x.spend, x.conversions, y.qualified')}),
j3 AS ({join('j2', 't_unq', 'x.clicks, x.spend, x.conversions, x.qualified, y.unqualified')}),
facts AS (
    SELECT CAST(j3.job_id AS INTEGER) AS job_id, strftime(d, '%Y-%m-%d') AS dates, CAST(h AS INTEGER) AS hours,
           CAST(coalesce(unqualified, 0) AS INTEGER) AS disqualified_application,
           CAST(coalesce(qualified, 0) AS INTEGER) AS qualified_application,
           CAST(coalesce(conversions, 0) AS INTEGER) AS conversion,
           CAST(coalesce(jc.company_id, 0) AS INTEGER) AS company_id,
           CAST(g AS INTEGER) AS group_id, CAST(ca AS INTEGER) AS campaign_id, CAST(p AS INTEGER) AS publisher_id,
           CASE WHEN coalesce(clicks, 0) > 0 THEN spend / clicks ELSE 0.0 END AS bid_set,
           CAST(coalesce(clicks, 0) AS INTEGER) AS clicks, CAST(coalesce(spend, 0) AS DOUBLE) AS spend_hour,
           'Cassandra' AS sources, (SELECT updated_at FROM batch_stamp) AS updated_at
    FROM j3 LEFT JOIN job_company jc ON jc.job_id = j3.job_id)"""


# Stored fact rows with null ids, counts and spend read as 0.
NORMALIZED_FACTS = """
nf AS (
    SELECT id, coalesce(job_id, 0) AS job_id, dates, hours, coalesce(publisher_id, 0) AS publisher_id,
           coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
           coalesce(company_id, 0) AS company_id, coalesce(clicks, 0) AS clicks,
           coalesce(conversion, 0) AS conversion, coalesce(qualified_application, 0) AS qualified_application,
           coalesce(disqualified_application, 0) AS disqualified_application,
           coalesce(spend_hour, 0.0) AS spend_hour, sources, timezone('UTC', updated_at) AS updated_at
    FROM hourly_facts)"""
