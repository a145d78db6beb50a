"""Shared DuckDB expressions and subqueries used by the SQL queries."""

FEED_KEY = "'^raw/(pollution|sensor|weather)/'"
CSV_KEY = "object_key LIKE '%.csv' AND NOT regexp_matches(object_key, '(^|/)[_.]')"
DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC without a time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def usable(value: str) -> str:
    """Return SQL that replaces non-finite measurements and the -999 sentinel with null."""
    return f"(CASE WHEN isfinite({value}) AND {value} <> -999 THEN {value} END)"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Return SQL that casts a string to ``data_type`` if it matches ``pattern``, else null."""
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type}) END)"


def text_date(text: str) -> str:
    """Return SQL that parses a date from a date or datetime string, as the loaders do."""
    pattern = r"(?s)\s*(\d{4}(-\d\d?)?|\d{4}-\d\d?-\d\d?([ T].*)?)\s*"
    year, month, day = (
        rf"try_cast(regexp_extract({text}, '(\d+)(?:-(\d+))?(?:-(\d+))?', {group}) AS INT)"
        for group in (1, 2, 3)
    )
    return f"""(CASE WHEN regexp_full_match({text}, '{pattern}') AND {year} > 0
        THEN try(make_date({year}, coalesce({month}, 1), coalesce({day}, 1))) END)"""


def nano_timestamp(text: str) -> str:
    """Return SQL that parses a timestamp from epoch nanoseconds, as the loaders do."""
    nanos = cast_if_matches(text, rf"\s*{DECIMAL}\s*", "DOUBLE")
    return f"make_timestamp(try_cast(trunc({nanos} / 1e9 * 1e6) AS BIGINT))"


def exact_time(text: str) -> str:
    """Return SQL that parses a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, else null."""
    return cast_if_matches(
        text, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"
    )


def strict_json(text: str) -> str:
    """Return SQL that parses JSON, yielding null if it is malformed.

    DuckDB's parser accepts trailing commas, so check for them outside string literals first.
    """
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""(CASE WHEN NOT regexp_matches({outside_strings}, ',\s*[]}}]')
        THEN try_cast({text} AS JSON) END)"""


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, or null for any other type."""
    return f"""(CASE WHEN json_type({document}, '{path}') = 'VARCHAR'
        THEN json_extract_string({document}, '{path}') END)"""


def cells(line: str) -> str:
    """Return SQL that splits a CSV line into cells and unquotes them."""
    return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END)"""


def cell_by_name(name: str) -> str:
    """Return SQL that looks up a ``data_lines`` cell by its lowercased header name.

    If the header repeats the name, the first match is used.
    """
    position = f"list_position(list_transform(names, lambda n: lower(n)), '{name}')"
    return f"nullif(cells[{position}], '')"


def file_lines(files: str) -> str:
    """Return a subquery that replaces each file's content with its non-empty ``lines``."""
    text = r"regexp_replace(try(decode(content)), '^\x{FEFF}', '')"
    return rf"""(SELECT * EXCLUDE (content),
        list_filter(regexp_split_to_array({text}, '\r?\n'), lambda l: l <> '') AS lines
        FROM {files})"""


def data_lines(files: str) -> str:
    """Return a subquery with one row per CSV data line, with its ``cells`` and header ``names``."""
    return f"""(SELECT *, {cells("line")} AS cells FROM (
        SELECT * EXCLUDE (lines), {cells("lines[1]")} AS names, unnest(lines[2:]) AS line
        FROM {file_lines(files)}))"""


def landing_csv_files(key_pattern: str = FEED_KEY) -> str:
    """Return a subquery of readable landing-bucket CSV files whose key matches ``key_pattern``."""
    return f"""(SELECT *, split_part(object_key, '/', 2) AS feed FROM lake_objects
        WHERE bucket_name = 'landing' AND content IS NOT NULL
          AND regexp_matches(object_key, {key_pattern}) AND {CSV_KEY})"""


DATED_WEATHER = f"""(
    SELECT * REPLACE (nullif(city, '') AS city, nullif(remark, '') AS remark),
           {text_date("time_date")} AS date
    FROM weather_readings)"""

DATED_POLLUTION = f"""(
    SELECT * REPLACE (nullif(city, '') AS city), {text_date("time_date")} AS date
    FROM pollution_readings)"""

DATED_SENSORS = f"""(
    SELECT *, timestamp::DATE AS date FROM (
        SELECT * REPLACE (nullif(city, '') AS city), {nano_timestamp("time_nano")} AS timestamp
        FROM sensor_readings))"""

DATED_FEEDS = f"""(
    SELECT 'weather' AS feed, station_id AS device_id, time_date AS raw_time, * FROM {DATED_WEATHER}
    UNION ALL BY NAME
    SELECT 'pollution' AS feed, station_id AS device_id, time_date AS raw_time, *
    FROM {DATED_POLLUTION}
    UNION ALL BY NAME
    SELECT 'sensor' AS feed, sensor_id AS device_id, time_nano AS raw_time, *
    FROM {DATED_SENSORS})"""

TIMED_WEATHER = f"""(
    SELECT *, {exact_time("time_date")} AS reading_time FROM weather_readings
    WHERE reading_time IS NOT NULL)"""

TIMED_POLLUTION = f"""(
    SELECT *, {exact_time("time_date")} AS reading_time FROM pollution_readings
    WHERE reading_time IS NOT NULL)"""

TIMED_SENSORS = r"""(
    SELECT *, make_timestamp(try_cast(time_nano[:10] AS BIGINT) * 1000000) AS reading_time
    FROM sensor_readings WHERE regexp_full_match(time_nano, '1\d{18}'))"""

TASK_SETTINGS = """(
    SELECT * REPLACE (coalesce(min_day, 21) AS min_day, coalesce(max_day, 31) AS max_day),
           CASE WHEN loader = 'sensor' AND city_prefix <> '' AND city_prefix NOT LIKE '%/'
                THEN city_prefix || '/' ELSE city_prefix END AS prefix
    FROM archive_tasks)"""

TASK_OBJECTS = rf"""(
    SELECT *, object_key[length(prefix) + 1:] AS rest, dest_prefix || rest AS dest_key,
           split_part(rest, '/', 1) AS date_folder,
           {cast_if_matches("split_part(date_folder, '-', 1)", r" *\+?\d+ *", "INT")} AS day
    FROM {TASK_SETTINGS} JOIN lake_objects
      ON bucket_name = source_bucket AND starts_with(object_key, prefix)
    WHERE object_key NOT LIKE '%/')"""

PLANNED_COPIES = f"""(
    SELECT * FROM {TASK_OBJECTS} WHERE loader <> 'sensor' OR day BETWEEN min_day AND max_day)"""

RELAY_EVENTS = """(
    SELECT DISTINCT event_id, records[1].s3.bucket.name AS bucket_name,
           records[1].s3.object.key AS object_key
    FROM relay_events)"""

RELAYED_EVENTS = f"""(
    SELECT *, 'processed/' || string_split(object_key, '/')[-1] AS dest
    FROM {RELAY_EVENTS} JOIN lake_objects USING (bucket_name, object_key)
    WHERE content IS NOT NULL AND bucket_name <> '' AND object_key <> ''
      AND object_key NOT LIKE '%/')"""

MESSAGES = f"""(
    SELECT *, {strict_json("body")} AS document FROM (SELECT DISTINCT * FROM arrival_messages))"""

OBJECT_EVENTS = f"""(
    SELECT *, min(pos) FILTER (NOT coalesce(bucket_name <> '' AND object_key <> '', false))
                  OVER (PARTITION BY message_id) AS bad_pos
    FROM (SELECT message_id, batch_id, received_at, pos,
                 {json_string("record", "$.s3.bucket.name")} AS bucket_name,
                 {json_string("record", "$.s3.object.key")} AS object_key,
                 {json_string("record", "$.eventName")} AS event_name
          FROM (SELECT *, unnest(records) AS record,
                       (generate_subscripts(records, 1) - 1)::INT AS pos
                FROM (SELECT *, json_extract(document, '$.Records[*]') AS records
                      FROM {MESSAGES}))))"""

ARRIVALS = f"""(
    SELECT * FROM {OBJECT_EVENTS}
    WHERE coalesce(pos < bad_pos, true) AND regexp_matches(object_key, {FEED_KEY}))"""

VALIDATED_MESSAGES = f"""(
    SELECT *, CASE WHEN document IS NULL THEN 'invalid_json'
                   WHEN json_type(document) <> 'OBJECT'
                     OR json_type(document, '$.Records') <> 'ARRAY' THEN 'bad_shape'
                   WHEN bad_pos IS NOT NULL THEN 'missing_bucket_or_key' END AS reason
    FROM {MESSAGES}
    LEFT JOIN (SELECT DISTINCT message_id, bad_pos FROM {OBJECT_EVENTS}) USING (message_id))"""

DECODED_FILENAME = """(
    CASE WHEN NOT contains(regexp_replace(filename, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
         THEN try(url_decode(replace(filename, '+', ' '))) END)"""

_AMOUNT_PATTERN = (
    r"(?i)\s*[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?"
    r"|nan|inf|infinity)\s*"
)

ORDER_FIELDS = rf"""(
    WITH requests AS (
        SELECT seq, received_at, {strict_json("coalesce(nullif(body, ''), '{}')")} AS document
        FROM order_requests),
    members AS (
        SELECT seq, arg_max(m.value, m.id) FILTER (m.key = 'order_id') AS id_json,
               arg_max(m.value, m.id) FILTER (m.key = 'amount') AS amount_json
        FROM requests, json_each(document) m GROUP BY seq)
    SELECT seq, received_at, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(id_json) = 'VARCHAR' THEN nullif(id_json ->> '$', '')
                WHEN id_json::VARCHAR NOT IN ('null', 'false', '[]', '{{}}')
                 AND try_cast(id_json::VARCHAR AS DOUBLE) IS DISTINCT FROM 0
                THEN id_json::VARCHAR END AS order_id,
           id_json IS NOT NULL AS names_id, amount_json IS NOT NULL AS names_amount,
           order_id IS NOT NULL AND coalesce(json_type(amount_json) <> 'NULL', false) AS complete,
           CASE WHEN json_type(amount_json) = 'BOOLEAN' THEN amount_json::BOOLEAN::DOUBLE
                WHEN regexp_full_match(amount_json ->> '$', '{_AMOUNT_PATTERN}')
                THEN try_cast(regexp_replace(amount_json ->> '$', '[\s_]', '', 'g') AS DOUBLE)
           END AS amount
    FROM requests LEFT JOIN members USING (seq))"""

ORDERS = f"""(
    SELECT seq, received_at, message,
           CASE WHEN message IS NULL THEN order_id END AS order_id,
           CASE WHEN message IS NULL THEN amount END AS amount,
           CASE WHEN message IS NULL THEN amount >= 100 AND NOT isnan(amount) END AS is_big
    FROM (SELECT *, CASE WHEN NOT is_object THEN 'Invalid JSON'
                         WHEN NOT complete THEN 'order_id and amount required'
                         WHEN amount IS NULL THEN 'amount must be a number' END AS message
          FROM {ORDER_FIELDS}))"""

CALLS = f"""(
    SELECT *, json_extract(answer, '$.info[*]') AS entries,
           {json_string("answer", "$.for_date")} AS for_date,
           coalesce(http_status = 200 AND json_type(answer) = 'OBJECT'
               AND coalesce(json_type(answer, '$.info'), 'ARRAY') = 'ARRAY'
               AND len(list_filter(entries, lambda e: json_type(e) <> 'OBJECT')) = 0, false) AS good
    FROM (SELECT *, {strict_json("body")} AS answer FROM estimate_responses))"""

ESTIMATE_ENTRIES = rf"""(
    SELECT call_id, pos, request_date, for_date, {json_string("entry", "$.name")} AS name,
           {cast_if_matches("(entry ->> '$.estimated_no_people')", r"-?\d+", "BIGINT")} AS estimated_no_people
    FROM (SELECT *, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS pos
          FROM {CALLS} WHERE good))"""

CURRENT_ESTIMATES = rf"""(
    SELECT day AS for_date, place,
           arg_max(estimated_no_people, [call_id, pos]) AS estimated_no_people,
           max(call_id) AS call_id, count(*) AS versions
    FROM (SELECT *, {cast_if_matches("for_date", r"\d{4}-\d\d-\d\d", "DATE")} AS day,
                 lower(trim(name, ' ')) AS place
          FROM {ESTIMATE_ENTRIES})
    WHERE day IS NOT NULL AND place <> '' AND estimated_no_people IS NOT NULL
    GROUP BY day, place)"""
