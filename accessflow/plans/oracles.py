"""Plain SQL statements of what the queries return, for testing (DuckDB dialect).

Each statement is self-contained and reads views named after the tables
(``request_messages``, ``status_updates``, ``client``, ``driver``, ``ride``,
``cars``, ``driver_cars_mapping``). They state results the straightforward way
(windows, self-joins, full scans), independently of the tuned Spark plans.
Validation uses DuckDB's JSON reader plus a check for repeated top-level keys.
"""

from __future__ import annotations

_FIELDS = ("customerId", "role", "status", "requestDateTime")


def _field(name: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(value, '$.{name}') END AS {name}")


_HAS_KEYS = " AND ".join(f"list_contains(json_keys(value), '{f}')" for f in _FIELDS)
_BAD_TYPE = " OR ".join(f"json_type(value, '$.{f}') NOT IN ('VARCHAR', 'NULL')" for f in _FIELDS)

# Records once each, classified by the first failing rule; accepted messages;
# the latest request per key; status writes; the state and the pending set.
REQUEST_VIEWS_SQL = f"""
rec AS (SELECT DISTINCT * FROM request_messages),
cls AS (
  SELECT topic, "partition", "offset", "timestamp", value,
    CASE
      WHEN value IS NULL THEN 'null_payload'
      WHEN NOT json_valid(value) THEN 'malformed'
      WHEN json_type(value) = 'OBJECT'
           AND len(json_keys(value)) <> len(list_distinct(json_keys(value))) THEN 'malformed'
      WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
      WHEN NOT ({_HAS_KEYS}) THEN 'missing_field'
      WHEN {_BAD_TYPE} THEN 'wrong_type'
      WHEN json_type(value, '$.customerId') = 'NULL' THEN 'null_id'
      WHEN json_extract_string(value, '$.customerId') = '' THEN 'empty_id'
    END AS reason
  FROM rec),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", reason,
    {', '.join(_field(f) for f in _FIELDS)}
  FROM cls WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND len(json_keys(value)) = len(list_distinct(json_keys(value)))),
acc AS (SELECT * FROM parsed WHERE reason IS NULL),
latest AS (
  SELECT customerId AS rowkey, customerId, role, status, requestDateTime,
         "timestamp" AS msg_timestamp, "partition" AS msg_partition, "offset" AS msg_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY customerId
                                     ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
        FROM acc) WHERE rn = 1),
upd AS (
  SELECT rowkey, status, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY written_at DESC, status DESC) AS rn
        FROM status_updates) WHERE rn = 1),
state_u AS (
  SELECT coalesce(l.rowkey, u.rowkey) AS rowkey, l.customerId, l.role,
         CASE WHEN u.rowkey IS NOT NULL AND (l.rowkey IS NULL OR u.written_at >= l.msg_timestamp)
              THEN u.status ELSE l.status END AS status,
         l.requestDateTime, l.msg_timestamp, l.msg_partition, l.msg_offset,
         CASE WHEN u.rowkey IS NOT NULL AND (l.rowkey IS NULL OR u.written_at >= l.msg_timestamp)
              THEN u.written_at END AS updated_at,
         l.rowkey IS NOT NULL AS in_requests, u.rowkey IS NOT NULL AS in_updates
  FROM latest l FULL OUTER JOIN upd u ON l.rowkey = u.rowkey),
state AS (SELECT rowkey, customerId, role, status, requestDateTime, msg_timestamp, msg_partition,
                 msg_offset FROM state_u),
pending AS (SELECT * FROM state WHERE status = 'new' AND role IN ('client', 'driver'))
"""

# The stock exports, as plain left joins.
EXPORT_VIEWS_SQL = """
csub AS (SELECT c.*, p.role, p.status, p.requestDateTime FROM client c
         JOIN pending p ON c.clientID = p.rowkey AND p.role = 'client'),
cexp AS (SELECT c.clientID, c.first_name, c.second_name, c.email, r.amount, r.duration,
                r.distance, r.send_request_time, r.ride_start_time
         FROM csub c LEFT JOIN ride r ON r.clientID = c.clientID),
dsub AS (SELECT d.*, p.role, p.status, p.requestDateTime FROM driver d
         JOIN pending p ON d.driverID = p.rowkey AND p.role = 'driver'),
drides AS (SELECT d.driverID, d.first_name, d.second_name, d.email, d.driver_licence_ISS,
                  d.driver_licence_EXP, r.amount, r.duration, r.distance, r.send_request_time,
                  r.ride_start_time
           FROM dsub d LEFT JOIN ride r ON r.driverID = d.driverID),
dper AS (SELECT x.*, m.carID, m.belonging_from, m.belonging_until
         FROM drides x LEFT JOIN driver_cars_mapping m ON m.driverID = x.driverID
           AND x.ride_start_time BETWEEN m.belonging_from AND m.belonging_until),
dexp AS (SELECT x.*, c.carID AS cars_carID, c.registration_number, c.type, c.seats_number,
                c.region, c.colour, c.country
         FROM dper x LEFT JOIN cars c ON c.carID = x.carID),
dper_dates AS (SELECT x.*, m.carID, m.belonging_from, m.belonging_until
         FROM drides x LEFT JOIN driver_cars_mapping m ON m.driverID = x.driverID
           AND try_strptime(substr(x.ride_start_time, 1, 10), '%Y-%m-%d')::DATE
               BETWEEN try_strptime(m.belonging_from, '%Y-%m-%d')::DATE
                   AND try_strptime(m.belonging_until, '%Y-%m-%d')::DATE),
dexp_dates AS (SELECT x.*, c.carID AS cars_carID, c.registration_number, c.type, c.seats_number,
                c.region, c.colour, c.country
         FROM dper_dates x LEFT JOIN cars c ON c.carID = x.carID),
dids AS (SELECT DISTINCT driverID FROM dsub),
sizes AS (
  SELECT 'client' AS role, clientID AS subject_id, count(*) AS "rows",
         count(send_request_time) AS rides FROM cexp GROUP BY clientID
  UNION ALL
  SELECT 'driver', driverID, count(*), count(send_request_time) FROM dexp GROUP BY driverID)
"""


def _with(body: str, exports: bool = False) -> str:
    views = REQUEST_VIEWS_SQL.strip()
    if exports:
        views += ",\n" + EXPORT_VIEWS_SQL.strip()
    return f"WITH {views}\n{body.strip()}\n"


MESSAGE_PAYLOADS_SQL = _with(
    'SELECT "partition", "offset", "timestamp", value FROM rec WHERE value IS NOT NULL')
REQUEST_PARSE_SQL = _with(
    'SELECT r."partition", r."offset", p.customerId, p.role, p.status, p.requestDateTime '
    'FROM rec r LEFT JOIN parsed p ON r.topic = p.topic AND r."partition" = p."partition" '
    'AND r."offset" = p."offset"')
ACCEPTED_MESSAGES_SQL = _with(
    'SELECT "partition", "offset", "timestamp", customerId, role, status, requestDateTime FROM acc')
REJECTED_MESSAGES_SQL = _with(
    'SELECT "partition", "offset", "timestamp", value, reason FROM cls WHERE reason IS NOT NULL')
KEYED_REQUESTS_SQL = _with(
    'SELECT customerId AS rowkey, "partition", "offset", "timestamp", customerId, role, status, '
    'requestDateTime FROM acc')
LATEST_REQUEST_PER_KEY_SQL = _with("SELECT * FROM latest")
STATUS_UPDATE_VIEW_SQL = _with(
    "SELECT rowkey, status, updated_at, customerId, role, requestDateTime FROM state_u "
    "WHERE in_updates")
REQUEST_STATE_SQL = _with("SELECT * FROM state")
PENDING_REQUESTS_SQL = _with("SELECT * FROM pending")
PENDING_COUNT_SQL = _with(
    "SELECT r.role, count(p.rowkey) AS pending FROM (VALUES ('client'), ('driver')) r(role) "
    "LEFT JOIN pending p ON p.role = r.role GROUP BY r.role")
PENDING_CLIENTS_BY_CLIENT_ID_SQL = _with(
    "SELECT rowkey AS clientID, customerId, role, status, requestDateTime, msg_timestamp, "
    "msg_partition, msg_offset FROM pending WHERE role = 'client'")
STATE_AS_OF_SQL = (
    REQUEST_STATE_SQL
    .replace("rec AS (SELECT DISTINCT * FROM request_messages)",
             "rec AS (SELECT DISTINCT * FROM request_messages "
             "WHERE \"timestamp\" < TIMESTAMPTZ '2024-07-01 00:00:00+00')")
    .replace("FROM status_updates)",
             "FROM status_updates WHERE written_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')"))
STATUS_HISTORY_SQL = _with("""
SELECT rowkey, row_number() OVER (PARTITION BY rowkey ORDER BY event_time, src, "partition" NULLS LAST,
         "offset" NULLS LAST, status NULLS FIRST) AS step,
       event_time, source, status, role, requestDateTime, "partition", "offset"
FROM (
  SELECT customerId AS rowkey, "timestamp" AS event_time, 'message' AS source, 0 AS src, status, role,
         requestDateTime, "partition", "offset" FROM acc
  UNION ALL
  SELECT rowkey, written_at, 'update', 1, status, NULL, NULL, NULL, NULL
  FROM (SELECT DISTINCT * FROM status_updates))
""")
TURNAROUND_SQL = _with("""
SELECT m.customerId AS rowkey, m."partition", m."offset", m."timestamp" AS requested_at,
       min(u.written_at) AS completed_at,
       (epoch_us(min(u.written_at)) - epoch_us(m."timestamp")) / 3600000000.0 AS hours
FROM (SELECT a.*, lead("timestamp") OVER (PARTITION BY customerId
        ORDER BY "timestamp", "partition", "offset") AS next_ts FROM acc a) m
JOIN status_updates u ON u.rowkey = m.customerId AND u.written_at >= m."timestamp"
  AND (m.next_ts IS NULL OR u.written_at < m.next_ts)
GROUP BY 1, 2, 3, 4
""")
REOPENED_SQL = _with("""
SELECT s.rowkey, c.completed_at, s.msg_timestamp AS reopened_at, s.status
FROM state s JOIN (
  SELECT u.rowkey, max(u.written_at) AS completed_at FROM status_updates u
  WHERE EXISTS (SELECT 1 FROM acc a WHERE a.customerId = u.rowkey AND u.written_at >= a."timestamp")
  GROUP BY u.rowkey) c ON c.rowkey = s.rowkey
WHERE s.msg_timestamp > c.completed_at
""")
OVERDUE_SQL = _with("""
SELECT rowkey, role, msg_timestamp,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(msg_timestamp))
                  / 86400000000.0) AS INTEGER) AS days_open
FROM pending WHERE msg_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
""")
BACKLOG_BY_AGE_SQL = _with("""
SELECT r.role, b.bucket, count(p.rowkey) AS requests
FROM (VALUES ('client'), ('driver')) r(role)
CROSS JOIN (VALUES ('0-7', -1000000, 7), ('8-30', 8, 30), ('31-90', 31, 90), ('90+', 91, 1000000))
     b(bucket, lo, hi)
LEFT JOIN (SELECT rowkey, role, floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')
             - epoch_us(msg_timestamp)) / 86400000000.0) AS days FROM pending) p
  ON p.role = r.role AND p.days BETWEEN b.lo AND b.hi
GROUP BY 1, 2
""")
DAILY_VOLUME_SQL = _with("""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, role, count(*) AS requests,
       count(DISTINCT customerId) AS subjects
FROM acc GROUP BY 1, 2
""")
ROLE_STATUS_VALUES_SQL = _with("""
SELECT a.role, a.status, a.messages, coalesce(l.n, 0) AS in_state
FROM (SELECT role, status, count(*) AS messages FROM acc GROUP BY 1, 2) a
LEFT JOIN (SELECT role, status, count(*) AS n FROM latest GROUP BY 1, 2) l
  ON a.role IS NOT DISTINCT FROM l.role AND a.status IS NOT DISTINCT FROM l.status
""")
REJECTS_PER_DAY_SQL = _with("""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, reason, count(*) AS messages
FROM cls WHERE reason IS NOT NULL GROUP BY 1, 2
""")
ROLE_CONFLICTS_SQL = _with("""
SELECT a.customerId AS rowkey, a.roles, l.role AS last_role
FROM (SELECT customerId, count(DISTINCT role) AS roles FROM acc GROUP BY 1
      HAVING count(DISTINCT role) >= 2) a
LEFT JOIN latest l ON l.rowkey = a.customerId
""")
CARS_TABLE_SQL = "SELECT * FROM cars"
CLIENT_REQUEST_JOIN_SQL = _with(
    "SELECT clientID, email, second_name, first_name, role, status, requestDateTime FROM csub", True)
DRIVER_REQUEST_JOIN_SQL = _with(
    "SELECT driverID, email, second_name, first_name, driver_licence_ISS, driver_licence_EXP, role, "
    "status, requestDateTime FROM dsub", True)
DRIVER_RIDES_SQL = _with("SELECT * FROM drides", True)
DRIVER_RIDE_PERIODS_SQL = _with("SELECT * FROM dper", True)
CLIENT_EXPORT_SQL = _with("SELECT * FROM cexp", True)
DRIVER_EXPORT_SQL = _with("SELECT * FROM dexp", True)
DRIVER_EXPORT_DATE_BOUNDS_SQL = _with("SELECT * FROM dexp_dates", True)
CHAIN_EXAMPLE_SQL = _with("""
SELECT s.clientID, s.email, r.amount, r.ride_start_time, c.registration_number
FROM csub s
LEFT JOIN ride r ON r.clientID = s.clientID AND r.amount >= 50
LEFT JOIN driver_cars_mapping m ON m.driverID = r.driverID
  AND r.ride_start_time BETWEEN m.belonging_from AND m.belonging_until
LEFT JOIN cars c ON m.carID = c.carID
""", True)
DRIVER_EXPORT_WITHOUT_CONTACT_SQL = _with(
    "SELECT * EXCLUDE (email, first_name, second_name) FROM dexp WHERE email IS NOT NULL", True)
DRIVER_CAR_HISTORY_SQL = _with("""
SELECT m.driverID, m.carID, m.belonging_from, m.belonging_until, c.registration_number, c.type,
       c.seats_number, c.region, c.colour, c.country
FROM driver_cars_mapping m LEFT JOIN cars c ON c.carID = m.carID
WHERE m.driverID IN (SELECT driverID FROM dids)
""", True)
CLIENT_RECIPIENTS_SQL = _with("SELECT DISTINCT clientID, email FROM cexp WHERE email IS NOT NULL", True)
CLIENT_RECIPIENT_NAMES_SQL = _with("""
SELECT clientID, email, first_name, second_name FROM (
  SELECT clientID, email, first_name, second_name, row_number() OVER (PARTITION BY clientID, email
           ORDER BY first_name NULLS FIRST, second_name NULLS FIRST) AS rn
  FROM cexp WHERE email IS NOT NULL) WHERE rn = 1
""", True)
CLIENT_COMPLETIONS_SQL = _with("""
SELECT rowkey, 'completed' AS status FROM pending
WHERE role = 'client' AND rowkey IN (SELECT clientID FROM cexp WHERE email IS NOT NULL)
""", True)
DRIVER_COMPLETIONS_SQL = _with("""
SELECT rowkey, 'completed' AS status FROM pending
WHERE role = 'driver' AND rowkey IN (SELECT driverID FROM dexp WHERE email IS NOT NULL)
""", True)
BOTH_ROLES_COMPLETIONS_SQL = _with("""
SELECT rowkey, role, 'completed' AS status FROM pending
WHERE (role = 'client' AND rowkey IN (SELECT clientID FROM cexp WHERE email IS NOT NULL))
   OR (role = 'driver' AND rowkey IN (SELECT driverID FROM dexp WHERE email IS NOT NULL))
""", True)
DRIVER_DELIVERY_MANIFEST_SQL = _with("""
SELECT driverID, email, count(*) AS "rows", count(cars_carID) AS rides_with_car
FROM dexp WHERE email IS NOT NULL GROUP BY 1, 2
""", True)
CLIENT_DELIVERED_RECORDS_SQL = _with("""
SELECT clientID, email, amount, duration, distance, send_request_time, ride_start_time
FROM cexp WHERE email IS NOT NULL
""", True)
EXPORT_SIZES_SQL = _with('SELECT role, subject_id, "rows", rides FROM sizes', True)
LARGEST_EXPORTS_SQL = _with("""
SELECT role, CAST(rk AS INTEGER) AS rank, subject_id, "rows" FROM (
  SELECT *, row_number() OVER (PARTITION BY role ORDER BY "rows" DESC, subject_id) AS rk FROM sizes)
WHERE rk <= 10
""", True)
ROW_MULTIPLICATION_SQL = _with("""
SELECT e.driverID, r.n AS after_rides, p.n AS after_periods, e.n AS after_cars
FROM (SELECT driverID, count(*) AS n FROM dexp GROUP BY 1) e
JOIN (SELECT driverID, count(*) AS n FROM drides GROUP BY 1) r USING (driverID)
JOIN (SELECT driverID, count(*) AS n FROM dper GROUP BY 1) p USING (driverID)
""", True)
CARS_WITHOUT_RIDES_SQL = _with("""
SELECT DISTINCT m.driverID, m.carID FROM driver_cars_mapping m
WHERE m.driverID IN (SELECT driverID FROM dids)
  AND NOT EXISTS (SELECT 1 FROM dexp e WHERE e.driverID = m.driverID AND e.carID = m.carID)
""", True)
RIDES_WITHOUT_CAR_SQL = _with("""
SELECT i.driverID,
       (SELECT count(*) FROM ride r WHERE r.driverID = i.driverID) AS rides,
       (SELECT count(*) FROM ride r WHERE r.driverID = i.driverID AND NOT EXISTS (
          SELECT 1 FROM driver_cars_mapping m WHERE m.driverID = r.driverID
            AND r.ride_start_time BETWEEN m.belonging_from AND m.belonging_until)) AS unmatched
FROM dids i
""", True)
LAST_DAY_RIDES_SQL = _with("""
SELECT r.driverID, r.ride_start_time, m.carID, m.belonging_from, m.belonging_until
FROM ride r JOIN driver_cars_mapping m ON m.driverID = r.driverID
  AND substr(r.ride_start_time, 1, 10) = m.belonging_until AND m.belonging_from <= m.belonging_until
WHERE r.driverID IN (SELECT driverID FROM dids)
""", True)
CLIENT_AMOUNT_TOTALS_SQL = _with("""
SELECT i.clientID, count(r.clientID) AS rides, sum(r.amount) AS total_amount,
       min(r.send_request_time) AS first_ride, max(r.send_request_time) AS last_ride
FROM (SELECT DISTINCT clientID FROM csub) i LEFT JOIN ride r ON r.clientID = i.clientID
GROUP BY 1
""", True)
SUBJECT_INVENTORY_SQL = _with("""
SELECT p.role, p.rowkey AS subject_id,
  CASE p.role WHEN 'client' THEN (SELECT count(*) FROM client c WHERE c.clientID = p.rowkey)
              ELSE (SELECT count(*) FROM driver d WHERE d.driverID = p.rowkey) END AS profile_rows,
  CASE p.role WHEN 'client' THEN (SELECT count(*) FROM ride r WHERE r.clientID = p.rowkey)
              ELSE (SELECT count(*) FROM ride r WHERE r.driverID = p.rowkey) END AS rides,
  CASE p.role WHEN 'client' THEN 0
              ELSE (SELECT count(*) FROM driver_cars_mapping m WHERE m.driverID = p.rowkey) END AS periods,
  (SELECT count(*) FROM acc a WHERE a.customerId = p.rowkey) AS requests
FROM pending p
WHERE (p.role = 'client' AND p.rowkey IN (SELECT clientID FROM client))
   OR (p.role = 'driver' AND p.rowkey IN (SELECT driverID FROM driver))
""", True)
MISSING_ADDRESSES_SQL = _with("""
SELECT p.role, p.rowkey AS subject_id, count(*) AS profile_rows
FROM pending p JOIN (SELECT 'client' AS role, clientID AS id, email FROM client
                     UNION ALL SELECT 'driver', driverID, email FROM driver) s
  ON s.role = p.role AND s.id = p.rowkey
GROUP BY 1, 2 HAVING count(s.email) = 0
""", True)
SHARED_ADDRESSES_SQL = _with("""
SELECT s.role, s.email, count(DISTINCT s.id) AS subjects
FROM (SELECT 'client' AS role, clientID AS id, email FROM client
      UNION ALL SELECT 'driver', driverID, email FROM driver) s
JOIN pending p ON p.role = s.role AND p.rowkey = s.id
WHERE s.email IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT s.id) >= 2
""", True)
UNKNOWN_SUBJECTS_SQL = _with("""
SELECT rowkey, role, requestDateTime, msg_timestamp FROM pending p
WHERE (role = 'client' AND rowkey NOT IN (SELECT clientID FROM client))
   OR (role = 'driver' AND rowkey NOT IN (SELECT driverID FROM driver))
""", True)
ROLE_MISMATCHES_SQL = _with("""
SELECT rowkey, role, CASE role WHEN 'client' THEN 'driver' ELSE 'client' END AS found_in FROM pending
WHERE (role = 'client' AND rowkey NOT IN (SELECT clientID FROM client)
       AND rowkey IN (SELECT driverID FROM driver))
   OR (role = 'driver' AND rowkey NOT IN (SELECT driverID FROM driver)
       AND rowkey IN (SELECT clientID FROM client))
""", True)
ORPHAN_IDS_SQL = """
SELECT 'driver' AS kind, driverID AS id, count(*) AS rides FROM ride
WHERE driverID IS NOT NULL AND driverID NOT IN (SELECT driverID FROM driver) GROUP BY 1, 2
UNION ALL
SELECT 'client', clientID, count(*) FROM ride
WHERE clientID IS NOT NULL AND clientID NOT IN (SELECT clientID FROM client) GROUP BY 1, 2
"""
DUPLICATE_IDS_SQL = """
SELECT 'client' AS role, clientID AS subject_id, count(*) AS "rows",
       count(DISTINCT (clientID, email, second_name, first_name)) AS distinct_rows
FROM client GROUP BY clientID HAVING count(*) >= 2
UNION ALL
SELECT 'driver', driverID, count(*),
       count(DISTINCT (driverID, email, second_name, first_name, driver_licence_ISS, driver_licence_EXP))
FROM driver GROUP BY driverID HAVING count(*) >= 2
"""
OVERLAPPING_PERIODS_SQL = """
WITH p AS (SELECT DISTINCT driverID, carID, belonging_from, belonging_until FROM driver_cars_mapping
           WHERE belonging_from IS NOT NULL AND belonging_until IS NOT NULL
             AND belonging_from <= belonging_until)
SELECT a.driverID, a.carID AS car_a, a.belonging_from AS from_a, a.belonging_until AS until_a,
       b.carID AS car_b, b.belonging_from AS from_b, b.belonging_until AS until_b
FROM p a JOIN p b ON a.driverID = b.driverID
 AND (a.belonging_from, a.belonging_until, a.carID) < (b.belonging_from, b.belonging_until, b.carID)
 AND a.belonging_from <= b.belonging_until AND b.belonging_from <= a.belonging_until
"""
RIDES_PER_MONTH_SQL = _with("""
SELECT 'client' AS role, r.clientID AS subject_id, substr(r.send_request_time, 1, 7) AS month,
       count(*) AS rides, sum(r.amount) AS total_amount
FROM ride r WHERE r.clientID IN (SELECT clientID FROM csub)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'driver', r.driverID, substr(r.send_request_time, 1, 7), count(*), sum(r.amount)
FROM ride r WHERE r.driverID IN (SELECT driverID FROM dids)
GROUP BY 1, 2, 3
""", True)
TABLE_ROW_COUNTS_SQL = """
SELECT 'client' AS table_name, count(*) AS "rows" FROM client
UNION ALL SELECT 'driver', count(*) FROM driver
UNION ALL SELECT 'ride', count(*) FROM ride
UNION ALL SELECT 'cars', count(*) FROM cars
UNION ALL SELECT 'driver_cars_mapping', count(*) FROM driver_cars_mapping
"""
STREAM_RECORDS_SQL = "SELECT * FROM request_messages"
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM request_messages"
REJECTS_PER_REASON_SQL = _with(
    "SELECT reason, count(*) AS messages FROM cls WHERE reason IS NOT NULL GROUP BY 1")
ACCEPTED_PER_HOUR_SQL = _with("""
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, role, count(*) AS requests
FROM acc GROUP BY 1, 2
""")
LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM request_messages),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max FROM r)
SELECT "partition", "offset", "timestamp",
       CAST(floor((epoch_us(before_max) - epoch_us("timestamp")) / 1000000.0) AS BIGINT) AS lag_seconds
FROM m WHERE before_max > "timestamp"
"""

LISTED_KEYS_STATE_SQL = _with(
    "SELECT * FROM state WHERE rowkey IN (SELECT rowkey FROM status_inquiries WHERE rowkey IS NOT NULL)")
ANSWER_REPORT_SQL = _with("""
, events AS (
  SELECT customerId AS rowkey, "timestamp" AS t, 0 AS kind, "partition" AS p, "offset" AS o, role,
         coalesce(status = 'new', false) AS opens FROM acc
  UNION ALL
  SELECT DISTINCT rowkey, written_at, 1, 0, 0, NULL, false FROM status_updates WHERE status = 'completed'),
chain AS (
  SELECT *, lag(opens, 1, false) OVER w AS was_open,
         min(CASE WHEN NOT opens THEN {'t': t, 'kind': kind} END) OVER (
           PARTITION BY rowkey ORDER BY t, kind, p, o ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ending
  FROM events WINDOW w AS (PARTITION BY rowkey ORDER BY t, kind, p, o))
SELECT strftime(t, '%Y-%m') AS month, role, count(*) AS opened,
       count(*) FILTER (ending.kind = 1 AND epoch_us(ending.t) - epoch_us(t) <= 30 * 86400000000) AS on_time,
       count(*) FILTER (ending.kind = 1 AND epoch_us(ending.t) - epoch_us(t) > 30 * 86400000000) AS late,
       count(*) FILTER (ending.kind = 0) AS withdrawn, count(*) FILTER (ending IS NULL) AS still_open
FROM chain WHERE opens AND NOT was_open GROUP BY 1, 2
""")
FIELD_PROFILE_SQL = _with("""
SELECT CAST("timestamp" AS DATE) AS day, j.key AS field,
       CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS messages
FROM (SELECT * FROM cls WHERE reason IS NULL OR reason NOT IN ('null_payload', 'malformed', 'not_object')),
     json_each(value) j
GROUP BY 1, 2, 3
""")
SPEC_DELIVERIES_SQL = _with("""
SELECT c.clientID, c.email, count(*) AS "rows"
FROM client c
JOIN state s ON s.rowkey = c.clientID AND s.status IN ('new', 'New') AND s.role IN ('client', 'Client')
LEFT JOIN ride r ON r.clientID = c.clientID AND r.amount >= 50
LEFT JOIN driver_cars_mapping m ON m.driverID = r.driverID
  AND r.ride_start_time BETWEEN m.belonging_from AND m.belonging_until
LEFT JOIN cars k ON m.carID = k.carID
WHERE c.email IS NOT NULL GROUP BY 1, 2
""")
DELIVERED_ROWS_SQL = _with("""
SELECT 'client' AS role, clientID AS subject_id, email, count(*) AS "rows" FROM cexp
WHERE email IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'driver', driverID, email, count(*) FROM dexp WHERE email IS NOT NULL GROUP BY 2, 3
""", True)
ACCESS_PACKAGE_SQL = _with("""
, held AS (
  SELECT 'client' AS role, customerId AS id FROM pending
  WHERE role = 'client' AND customerId IN (SELECT clientID FROM client)
  UNION ALL
  SELECT 'driver', customerId FROM pending
  WHERE role = 'driver' AND customerId IN (SELECT driverID FROM driver)),
periods AS (SELECT h.role, h.id, m.* FROM held h JOIN driver_cars_mapping m
            ON h.role = 'driver' AND m.driverID = h.id)
SELECT h.role, h.id AS subject_id, 'profile' AS section, t.* EXCLUDE (clientID)
FROM held h JOIN client t ON h.role = 'client' AND t.clientID = h.id
UNION ALL BY NAME
SELECT h.role, h.id AS subject_id, 'profile' AS section, t.* EXCLUDE (driverID)
FROM held h JOIN driver t ON h.role = 'driver' AND t.driverID = h.id
UNION ALL BY NAME
SELECT h.role, h.id AS subject_id, 'ride' AS section, t.* EXCLUDE (clientID, driverID)
FROM held h JOIN ride t ON h.id = CASE h.role WHEN 'client' THEN t.clientID ELSE t.driverID END
UNION ALL BY NAME
SELECT role, id AS subject_id, 'period' AS section, carID, belonging_from, belonging_until FROM periods
UNION ALL BY NAME
SELECT p.role, p.id AS subject_id, 'car' AS section, c.*
FROM (SELECT DISTINCT role, id, carID FROM periods) p JOIN cars c ON c.carID = p.carID
UNION ALL BY NAME
SELECT h.role, h.id AS subject_id, 'request' AS section, a."timestamp" AS requested_at,
       a.role AS requested_role, a.status, a.requestDateTime
FROM held h JOIN acc a ON a.customerId = h.id
""")
MISSPELT_IDS_SQL = _with("""
, subjects AS (SELECT 'client' AS role, clientID AS id FROM client
               UNION SELECT 'driver', driverID FROM driver),
bare AS (SELECT *, trim(customerId, chr(32) || chr(9) || chr(10) || chr(13)) AS b FROM pending)
SELECT rowkey, role, id AS subject_id, msg_timestamp
FROM (SELECT *, CASE WHEN regexp_full_match(b, '[0-9]{1,9}') THEN lpad(b, 10, '0') ELSE b END AS id FROM bare)
WHERE (role, id) IN (SELECT (role, id) FROM subjects)
  AND (role, customerId) NOT IN (SELECT (role, id) FROM subjects)
""")
UNHEARD_SQL = _with("""
, subjects AS (SELECT 'client' AS role, clientID AS id FROM client
               UNION SELECT 'driver', driverID FROM driver),
named AS (
  SELECT DISTINCT c."timestamp" AS t, c."partition" AS p, c."offset" AS o,
         unnest(list_append(list_filter(regexp_extract_all(c.value, '[0-9]+'), lambda x: length(x) = 10), r.key)) AS id
  FROM cls c JOIN rec r USING (topic, "partition", "offset")
  WHERE c.reason IS NOT NULL AND c.value IS NOT NULL)
SELECT s.role, s.id AS subject_id, count(*) AS rejected, max(t) AS last_rejected_at
FROM named n JOIN subjects s ON s.id = n.id
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.rowkey = n.id
                  AND (l.msg_timestamp, l.msg_partition, l.msg_offset) > (n.t, n.p, n.o))
GROUP BY 1, 2
""")
EXPIRED_FOLDERS_SQL = """
SELECT folder, max(written_at) AS last_written_at, count(*) AS deliveries, sum(bytes) AS bytes
FROM (SELECT DISTINCT * FROM delivery_log) d
GROUP BY folder
HAVING max(written_at) < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY
   AND bool_and(EXISTS (SELECT 1 FROM status_updates u WHERE u.rowkey = d.rowkey AND u.status = 'completed'
                        AND u.written_at >= d.written_at))
"""
DELIVERY_INCIDENTS_SQL = """
WITH done AS (SELECT *, lag(t) OVER (PARTITION BY rowkey ORDER BY t) AS before
              FROM (SELECT DISTINCT rowkey, written_at AS t FROM status_updates WHERE status = 'completed')),
ends AS (SELECT * FROM done
         UNION ALL
         SELECT k.rowkey, NULL, max(d.t) FROM (SELECT DISTINCT rowkey FROM delivery_log) k
         LEFT JOIN done d USING (rowkey) GROUP BY 1),
closed AS (
  SELECT e.rowkey, e.t AS completed_at, min(l.written_at) AS first_delivery_at, max(l.written_at) AS last_delivery_at,
         coalesce(list_sort(list(DISTINCT l.folder) FILTER (l.folder IS NOT NULL)), []) AS folders
  FROM ends e LEFT JOIN delivery_log l ON l.rowkey = e.rowkey
    AND (e.before IS NULL OR l.written_at > e.before) AND (e.t IS NULL OR l.written_at <= e.t)
  GROUP BY e.rowkey, e.t, e.before)
SELECT *, CASE WHEN completed_at IS NULL THEN 'not_completed' WHEN len(folders) = 0 THEN 'not_delivered'
               ELSE 'repeated' END AS problem
FROM closed WHERE CASE WHEN completed_at IS NULL THEN len(folders) > 0 ELSE len(folders) <> 1 END
"""
# Days one by one; a period without an end runs to a day beyond all others.
REPAIRED_PERIODS_SQL = """
WITH b AS (
  SELECT driverID, carID, belonging_until IS NULL AS endless,
         try_strptime(belonging_from, '%Y-%m-%d')::DATE AS f,
         coalesce(try_strptime(belonging_until, '%Y-%m-%d')::DATE, DATE '2060-01-01') AS u
  FROM driver_cars_mapping
  WHERE regexp_full_match(belonging_from, '\\d{4}-\\d\\d-\\d\\d') AND f IS NOT NULL AND (belonging_until IS NULL OR
    (regexp_full_match(belonging_until, '\\d{4}-\\d\\d-\\d\\d') AND try_strptime(belonging_until, '%Y-%m-%d') IS NOT NULL))),
days AS (SELECT DISTINCT driverID, carID,
                unnest(generate_series(least(f, u), greatest(f, u), INTERVAL 1 DAY))::DATE AS d FROM b),
islands AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY driverID, carID ORDER BY d) AS INT) AS i FROM days)
SELECT driverID, carID, strftime(min(d), '%Y-%m-%d') AS belonging_from,
       CASE WHEN max(d) < DATE '2060-01-01' THEN strftime(max(d), '%Y-%m-%d') END AS belonging_until
FROM islands GROUP BY driverID, carID, i
"""

ORACLE_SQL: dict[str, str] = {
    "message_payloads": MESSAGE_PAYLOADS_SQL,
    "request_parse": REQUEST_PARSE_SQL,
    "request_validate": ACCEPTED_MESSAGES_SQL,
    "request_rejects": REJECTED_MESSAGES_SQL,
    "request_keying": KEYED_REQUESTS_SQL,
    "request_upsert": LATEST_REQUEST_PER_KEY_SQL,
    "batch_request_intake": LATEST_REQUEST_PER_KEY_SQL,
    "request_status_update": STATUS_UPDATE_VIEW_SQL,
    "request_state_scan": REQUEST_STATE_SQL,
    "request_state_compaction": REQUEST_STATE_SQL,
    "pending_requests": PENDING_REQUESTS_SQL,
    "pending_request_count": PENDING_COUNT_SQL,
    "request_key_rename": PENDING_CLIENTS_BY_CLIENT_ID_SQL,
    "request_state_as_of": STATE_AS_OF_SQL,
    "request_status_history": STATUS_HISTORY_SQL,
    "request_turnaround": TURNAROUND_SQL,
    "reopened_requests": REOPENED_SQL,
    "overdue_requests": OVERDUE_SQL,
    "pending_backlog_by_age": BACKLOG_BY_AGE_SQL,
    "daily_request_volume": DAILY_VOLUME_SQL,
    "status_value_counts": ROLE_STATUS_VALUES_SQL,
    "reject_reason_counts": REJECTS_PER_DAY_SQL,
    "role_conflict_keys": ROLE_CONFLICTS_SQL,
    "catalog_table_scan": CARS_TABLE_SQL,
    "subject_request_join": CLIENT_REQUEST_JOIN_SQL,
    "driver_request_join": DRIVER_REQUEST_JOIN_SQL,
    "subject_rides_join": DRIVER_RIDES_SQL,
    "ride_car_interval_join": DRIVER_RIDE_PERIODS_SQL,
    "car_lookup_join": DRIVER_EXPORT_SQL,
    "client_export": CLIENT_EXPORT_SQL,
    "export_projection": CLIENT_EXPORT_SQL,
    "driver_export": DRIVER_EXPORT_SQL,
    "driver_export_date_bounds": DRIVER_EXPORT_DATE_BOUNDS_SQL,
    "export_join_chain": CHAIN_EXAMPLE_SQL,
    "export_strip_contact": DRIVER_EXPORT_WITHOUT_CONTACT_SQL,
    "driver_car_history_export": DRIVER_CAR_HISTORY_SQL,
    "export_recipients": CLIENT_RECIPIENTS_SQL,
    "recipient_names": CLIENT_RECIPIENT_NAMES_SQL,
    "completion_markers": CLIENT_COMPLETIONS_SQL,
    "client_fulfilment": CLIENT_COMPLETIONS_SQL,
    "fulfilment_resume": CLIENT_COMPLETIONS_SQL,
    "driver_fulfilment": DRIVER_COMPLETIONS_SQL,
    "fulfilment_cycle": BOTH_ROLES_COMPLETIONS_SQL,
    "delivery_manifest": DRIVER_DELIVERY_MANIFEST_SQL,
    "export_delivery_files": CLIENT_DELIVERED_RECORDS_SQL,
    "export_rows_per_subject": EXPORT_SIZES_SQL,
    "largest_exports": LARGEST_EXPORTS_SQL,
    "export_row_multiplication": ROW_MULTIPLICATION_SQL,
    "cars_without_rides": CARS_WITHOUT_RIDES_SQL,
    "rides_without_car": RIDES_WITHOUT_CAR_SQL,
    "last_day_rides": LAST_DAY_RIDES_SQL,
    "client_amount_totals": CLIENT_AMOUNT_TOTALS_SQL,
    "subject_data_inventory": SUBJECT_INVENTORY_SQL,
    "missing_address_subjects": MISSING_ADDRESSES_SQL,
    "shared_address_subjects": SHARED_ADDRESSES_SQL,
    "unknown_subject_requests": UNKNOWN_SUBJECTS_SQL,
    "role_mismatch_requests": ROLE_MISMATCHES_SQL,
    "orphan_rides": ORPHAN_IDS_SQL,
    "duplicate_subject_ids": DUPLICATE_IDS_SQL,
    "ownership_overlaps": OVERLAPPING_PERIODS_SQL,
    "export_ride_months": RIDES_PER_MONTH_SQL,
    "business_tables_setup": TABLE_ROW_COUNTS_SQL,
    "table_load_if_empty": TABLE_ROW_COUNTS_SQL,
    "request_stream_source": STREAM_RECORDS_SQL,
    "stream_request_intake": LATEST_REQUEST_PER_KEY_SQL,
    "stream_intake_resume": LATEST_REQUEST_PER_KEY_SQL,
    "stream_request_dedup": DISTINCT_RECORDS_SQL,
    "stream_reject_counts": REJECTS_PER_REASON_SQL,
    "stream_requests_per_hour": ACCEPTED_PER_HOUR_SQL,
    "stream_pending_backlog": PENDING_COUNT_SQL,
    "stream_late_messages": LATE_RECORDS_SQL,
    "request_state_refresh": REQUEST_STATE_SQL,
    "request_state_lookup": LISTED_KEYS_STATE_SQL,
    "monthly_answer_report": ANSWER_REPORT_SQL,
    "message_field_profile": FIELD_PROFILE_SQL,
    "export_spec_fulfilment": SPEC_DELIVERIES_SQL,
    "subject_access_package": ACCESS_PACKAGE_SQL,
    "misspelt_id_requests": MISSPELT_IDS_SQL,
    "unheard_requesters": UNHEARD_SQL,
    "delivery_retention_sweep": EXPIRED_FOLDERS_SQL,
    "delivery_incidents": DELIVERY_INCIDENTS_SQL,
    "car_period_repair": REPAIRED_PERIODS_SQL,
}
