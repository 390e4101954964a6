"""Reference SQL for the reports whose result SQL states exactly.

Each constant is DuckDB SQL over the tables ``route_stops``,
``stop_revisions`` and ``line_palette`` registered as views.  Tests run
them next to the Spark jobs and compare results; they restate the rules
of parsing, keys, pairing and ranking independently of the DataFrame code.
"""

from __future__ import annotations

from routegraph.functions.names import WHITESPACE_CHARS

_WS = WHITESPACE_CHARS
_SPACES = " " * len(_WS)
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(col: str) -> str:
    t = f"trim({col}, '{_WS}')"
    return (
        f"CASE WHEN regexp_full_match({t}, '{_DEC}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _label(col: str) -> str:
    untagged = f"regexp_replace({col}, '\\[[^\\]\\n]*\\]', '', 'g')"
    spaced = f"translate({untagged}, '{_WS}', '{_SPACES}')"
    return f"trim(regexp_replace({spaced}, ' {{2,}}', ' ', 'g'), ' ')"


def _key(col: str) -> str:
    return f"lower({_label(col)})"


_TYPED = f"""typed AS (
  SELECT row_id, {_num('stop_id')} AS stop_id, station_name, {_num('dist_km')} AS dist_km,
         line, opened, layout, {_num('lat')} AS lat, {_num('lon')} AS lon
  FROM route_stops)"""

_PROFILES = """directed AS (
  SELECT row_id, stop_id, station_name, dist_km, line, lat, lon FROM typed
  WHERE station_name IS NOT NULL AND line IS NOT NULL AND stop_id IS NOT NULL
    AND dist_km IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
undirected AS (
  SELECT row_id, stop_id, station_name, dist_km, line, lat, lon FROM typed
  WHERE station_name IS NOT NULL AND line IS NOT NULL AND stop_id IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL
    AND lat BETWEEN 28.0 AND 29.5 AND lon BETWEEN 76.5 AND 78.5),
multigraph AS (
  SELECT row_id, stop_id, station_name, dist_km, line, lat, lon FROM typed
  WHERE station_name IS NOT NULL AND line IS NOT NULL AND dist_km IS NOT NULL)"""


def _pairs(src: str, name: str) -> str:
    return f"""{name} AS (
  SELECT * FROM (
    SELECT row_id, line, station_name AS name, {_key('station_name')} AS src_key,
           lead(row_id) OVER w AS next_row_id,
           lead({_key('station_name')}) OVER w AS dst_key,
           lead(station_name) OVER w AS next_name,
           CAST(row_number() OVER w AS INTEGER) AS seq
    FROM {src}
    WINDOW w AS (PARTITION BY line ORDER BY dist_km ASC NULLS LAST, row_id))
  WHERE next_row_id IS NOT NULL)"""


def _stations(src: str, name: str) -> str:
    return f"""{name} AS (
  SELECT {_key('station_name')} AS station_key,
         arg_min(station_name, row_id) AS station_name,
         avg(lat) AS lat, avg(lon) AS lon,
         list_sort(list(DISTINCT line)) AS lines,
         CAST(count(DISTINCT line) AS BIGINT) AS num_lines
  FROM {src} GROUP BY 1)"""


_BASE = "WITH " + ",\n".join(
    [
        _TYPED,
        _PROFILES,
        _pairs("directed", "dpairs"),
        _pairs("undirected", "upairs"),
        _pairs("multigraph", "mpairs"),
        _stations("directed", "dstations"),
        _stations("undirected", "ustations"),
        """dedges AS (
  SELECT src_key, dst_key, CAST(count(*) AS BIGINT) AS weight FROM dpairs
  WHERE src_key <> dst_key GROUP BY 1, 2)""",
        """uedges AS (
  SELECT least(src_key, dst_key) AS src_key, greatest(src_key, dst_key) AS dst_key,
         list_sort(list(DISTINCT line)) AS lines
  FROM upairs WHERE src_key <> dst_key GROUP BY 1, 2)""",
        """ddeg AS (
  SELECT s.station_key,
         CAST(coalesce(i.n, 0) + coalesce(o.n, 0) AS BIGINT) AS degree,
         CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree,
         CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree
  FROM dstations s
  LEFT JOIN (SELECT dst_key AS k, count(*) AS n FROM dedges GROUP BY 1) i ON i.k = s.station_key
  LEFT JOIN (SELECT src_key AS k, count(*) AS n FROM dedges GROUP BY 1) o ON o.k = s.station_key)""",
        """mnames AS (
  SELECT """ + _key("station_name") + """ AS station_key, arg_min(station_name, row_id) AS station_name
  FROM multigraph GROUP BY 1)""",
        """mdeg AS (
  SELECT k AS station_key, CAST(sum(i) + sum(o) AS BIGINT) AS degree,
         CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
  FROM (SELECT src_key AS k, 0 AS i, 1 AS o FROM mpairs
        UNION ALL SELECT dst_key, 1, 0 FROM mpairs) GROUP BY 1)""",
    ]
)


def _q(body: str) -> str:
    return _BASE + "\n" + body


COERCE_STOPS_SQL = _q("SELECT row_id, stop_id, station_name, dist_km, line, lat, lon FROM typed")
STOPS_INGEST_SQL = _q("SELECT row_id, stop_id, station_name, dist_km, line, opened, layout, lat, lon FROM typed")
CLEAN_STOPS_DIRECTED_SQL = _q("SELECT * FROM directed")
CLEAN_STOPS_UNDIRECTED_SQL = _q("SELECT * FROM undirected")
CLEAN_STOPS_MULTIGRAPH_SQL = _q("SELECT * FROM multigraph")
STOPS_OUTSIDE_BOX_SQL = _q(f"""
SELECT row_id, station_name, {_key('station_name')} AS station_key, line, lat, lon FROM typed
WHERE station_name IS NOT NULL AND line IS NOT NULL AND stop_id IS NOT NULL
  AND lat IS NOT NULL AND lon IS NOT NULL
  AND NOT (lat BETWEEN 28.0 AND 29.5 AND lon BETWEEN 76.5 AND 78.5)""")
STOPS_QUARANTINE_SQL = _q("""
SELECT row_id, list_sort(list_filter([
  CASE WHEN dist_km IS NULL THEN 'dist_km' END, CASE WHEN lat IS NULL THEN 'lat' END,
  CASE WHEN line IS NULL THEN 'line' END, CASE WHEN lon IS NULL THEN 'lon' END,
  CASE WHEN station_name IS NULL THEN 'station_name' END,
  CASE WHEN stop_id IS NULL THEN 'stop_id' END], lambda x: x IS NOT NULL)) AS missing
FROM typed
WHERE stop_id IS NULL OR dist_km IS NULL OR station_name IS NULL OR line IS NULL
   OR lat IS NULL OR lon IS NULL""")
NAME_KEYS_SQL = _q(f"""
SELECT station_name, {_key('station_name')} AS station_key, {_label('station_name')} AS label
FROM (SELECT DISTINCT station_name FROM route_stops WHERE station_name IS NOT NULL)""")
LINE_COLORS_SQL = _q("""
SELECT l.line, coalesce(p.color, '#4f4f4f') AS color, p.color IS NOT NULL AS in_palette
FROM (SELECT DISTINCT line FROM directed) l LEFT JOIN line_palette p ON p.line = l.line""")
STATION_TABLE_SQL = _q("SELECT * FROM dstations")
STATION_TABLE_BOXED_SQL = _q(f"""
SELECT station_key, station_name, {_label('station_name')} AS label, lat, lon, lines, num_lines
FROM ustations""")
CONSECUTIVE_PAIRS_SQL = _q("SELECT row_id, next_row_id, line, seq, src_key, dst_key FROM dpairs")
DIRECTED_EDGES_SQL = _q("SELECT * FROM dedges")
UNDIRECTED_EDGES_SQL = _q("SELECT * FROM uedges")
MULTIGRAPH_EDGES_SQL = _q("SELECT row_id, line, src_key, dst_key, 1 AS weight FROM mpairs")
SELF_LOOP_PAIRS_SQL = _q("""
SELECT row_id, next_row_id, line, src_key AS station_key, name, next_name
FROM dpairs WHERE src_key = dst_key""")
BIDIRECTIONAL_PAIRS_SQL = _q("""
SELECT a.src_key AS a_key, a.dst_key AS b_key, a.weight AS weight_ab, b.weight AS weight_ba
FROM dedges a JOIN dedges b ON a.src_key = b.dst_key AND a.dst_key = b.src_key
WHERE a.src_key < a.dst_key""")
STATION_ALIASES_SQL = _q(f"""
SELECT station_name, {_key('station_name')} AS station_key, min(row_id) AS first_row_id
FROM multigraph GROUP BY station_name""")
NAME_VARIANTS_SQL = _q(f"""
SELECT station_key, CAST(count(*) AS BIGINT) AS n_spellings,
       list_sort(list(station_name)) AS spellings, CAST(sum(n) AS BIGINT) AS stops
FROM (SELECT station_name, {_key('station_name')} AS station_key, count(*) AS n
      FROM multigraph GROUP BY station_name)
GROUP BY station_key HAVING count(*) >= 2""")
STATIONS_PER_LINE_SQL = _q("""
SELECT line, CAST(count(DISTINCT station_name) AS BIGINT) AS stations FROM undirected GROUP BY line""")
NETWORK_COUNTS_SQL = _q("""
SELECT (SELECT CAST(count(DISTINCT line) AS BIGINT) FROM undirected) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM ustations) AS stations""")
MAP_EXTENT_SQL = _q("""
SELECT min(lon) - 0.02 AS min_lon, max(lon) + 0.02 AS max_lon,
       min(lat) - 0.02 AS min_lat, max(lat) + 0.02 AS max_lat FROM ustations""")
ROUTE_POLYLINES_SQL = _q("""
SELECT u.line, CAST(row_number() OVER (PARTITION BY u.line ORDER BY u.dist_km ASC NULLS LAST, u.row_id) AS INTEGER) AS seq,
       u.row_id, u.lon, u.lat, coalesce(p.color, '#4f4f4f') AS color
FROM undirected u LEFT JOIN line_palette p ON p.line = u.line""")
STATION_DEGREES_SQL = _q("SELECT * FROM ddeg")
MULTIGRAPH_DEGREES_SQL = _q("SELECT * FROM mdeg")
ISOLATED_STATIONS_SQL = _q("""
SELECT s.station_key, s.station_name FROM dstations s JOIN ddeg d USING (station_key)
WHERE d.degree = 0""")
ISOLATED_STATIONS_MULTIGRAPH_SQL = _q("""
SELECT station_key, station_name FROM mnames
WHERE station_key NOT IN (SELECT station_key FROM mdeg)""")
DEGREE_BY_SPELLING_SQL = _q(f"""
SELECT a.station_name, a.station_key, d.degree, d.in_degree, d.out_degree
FROM (SELECT DISTINCT station_name, {_key('station_name')} AS station_key FROM multigraph) a
JOIN mdeg d USING (station_key)""")
DANGLING_STATIONS_SQL = _q("""
SELECT s.station_key, s.station_name, d.in_degree FROM dstations s JOIN ddeg d USING (station_key)
WHERE d.out_degree = 0""")
DEGREE_DISTRIBUTION_SQL = _q("""
SELECT degree, CAST(count(*) AS BIGINT) AS stations FROM ddeg GROUP BY degree""")
INTERCHANGE_STATIONS_SQL = _q("""
SELECT s.station_key, s.station_name, s.lines, s.num_lines, d.degree
FROM dstations s JOIN ddeg d USING (station_key) WHERE s.num_lines >= 2""")
PROFILE_COUNTS_SQL = _q("""
SELECT 'directed' AS profile, (SELECT CAST(count(*) AS BIGINT) FROM directed) AS stop_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM dstations) AS stations,
       (SELECT CAST(count(*) AS BIGINT) FROM dedges) AS edges,
       (SELECT CAST(count(*) AS BIGINT) FROM dedges WHERE weight > 1) AS weighted_edges
UNION ALL
SELECT 'undirected', (SELECT count(*) FROM undirected), (SELECT count(*) FROM ustations),
       (SELECT count(*) FROM uedges), NULL
UNION ALL
SELECT 'multigraph', (SELECT count(*) FROM multigraph), (SELECT count(*) FROM mnames),
       (SELECT count(*) FROM mpairs), NULL""")
BUSIEST_STATIONS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY d.degree DESC, s.station_key) AS INTEGER) AS rank,
       s.station_key, s.station_name, d.degree
FROM dstations s JOIN ddeg d USING (station_key)
ORDER BY d.degree DESC, s.station_key LIMIT 10""")
LEAST_CONNECTED_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY degree DESC, station_key) AS INTEGER) AS rank,
       station_key, station_name, degree
FROM (SELECT s.station_key, s.station_name, d.degree FROM dstations s JOIN ddeg d USING (station_key)
      ORDER BY d.degree ASC, s.station_key DESC LIMIT 10)""")
LEAST_CONNECTED_MULTIGRAPH_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY d.degree, d.station_key) AS INTEGER) AS rank,
       d.station_key, n.station_name, d.degree
FROM mdeg d JOIN mnames n USING (station_key) ORDER BY d.degree, d.station_key LIMIT 10""")
TOP_IN_DEGREE_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY d.in_degree DESC, d.station_key) AS INTEGER) AS rank,
       d.station_key, n.station_name, d.in_degree
FROM mdeg d JOIN mnames n USING (station_key) ORDER BY d.in_degree DESC, d.station_key LIMIT 5""")
TOP_OUT_DEGREE_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY d.out_degree DESC, d.station_key) AS INTEGER) AS rank,
       d.station_key, n.station_name, d.out_degree
FROM mdeg d JOIN mnames n USING (station_key) ORDER BY d.out_degree DESC, d.station_key LIMIT 5""")
TOP_LINES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY stations DESC, line) AS INTEGER) AS rank, line, stations
FROM (SELECT line, CAST(count(DISTINCT station_name) AS BIGINT) AS stations FROM undirected GROUP BY line)
ORDER BY stations DESC, line LIMIT 8""")
LINE_PANEL_SQL = _q("""
SELECT t.rank, t.line, t.stations, coalesce(p.color, '#4f4f4f') AS color
FROM (SELECT CAST(row_number() OVER (ORDER BY stations DESC, line) AS INTEGER) AS rank, line, stations
      FROM (SELECT line, CAST(count(DISTINCT station_name) AS BIGINT) AS stations FROM undirected GROUP BY line)
      ORDER BY stations DESC, line LIMIT 8) t
LEFT JOIN line_palette p ON p.line = t.line""")
COORDINATE_CONFLICTS_SQL = _q(f"""
SELECT station_key, CAST(count(*) AS BIGINT) AS n_coords, max(lat) - min(lat) AS lat_span,
       max(lon) - min(lon) AS lon_span, CAST(sum(n) AS BIGINT) AS stops
FROM (SELECT {_key('station_name')} AS station_key, lat, lon, count(*) AS n FROM directed GROUP BY 1, 2, 3)
GROUP BY station_key HAVING count(*) > 1""")
REPEATED_STOPS_SQL = """
SELECT min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS copies, list_sort(list(row_id)) AS row_ids
FROM route_stops
GROUP BY stop_id, station_name, dist_km, line, opened, layout, lat, lon HAVING count(*) >= 2"""
_WINNERS = """WITH feed AS (SELECT DISTINCT * FROM stop_revisions),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id
          ORDER BY changed_at DESC, revision_id DESC) AS n FROM feed) WHERE n = 1)"""
STALE_REVISIONS_SQL = _WINNERS + """
SELECT f.revision_id, f.row_id, f.op, w.revision_id AS superseded_by,
       f.received_at > w.received_at AS arrived_after_winner
FROM feed f JOIN win w ON f.row_id = w.row_id WHERE f.revision_id <> w.revision_id"""
REDELIVERED_REVISIONS_SQL = """
SELECT revision_id, CAST(count(*) AS BIGINT) AS deliveries FROM stop_revisions
GROUP BY revision_id HAVING count(*) >= 2"""
STOP_REVISIONS_MERGE_SQL = _WINNERS + """
SELECT row_id, stop_id, station_name, dist_km, line, opened, layout, lat, lon
FROM route_stops WHERE row_id NOT IN (SELECT row_id FROM win)
UNION ALL
SELECT row_id, stop_id, station_name, dist_km, line, opened, layout, lat, lon
FROM win WHERE op <> 'delete'"""

REFERENCE_SQL = {
    "coerce_stops": COERCE_STOPS_SQL,
    "stops_ingest": STOPS_INGEST_SQL,
    "clean_stops_directed": CLEAN_STOPS_DIRECTED_SQL,
    "clean_stops_undirected": CLEAN_STOPS_UNDIRECTED_SQL,
    "clean_stops_multigraph": CLEAN_STOPS_MULTIGRAPH_SQL,
    "stops_outside_box": STOPS_OUTSIDE_BOX_SQL,
    "stops_quarantine": STOPS_QUARANTINE_SQL,
    "name_keys": NAME_KEYS_SQL,
    "station_table": STATION_TABLE_SQL,
    "station_table_boxed": STATION_TABLE_BOXED_SQL,
    "consecutive_pairs": CONSECUTIVE_PAIRS_SQL,
    "directed_edges": DIRECTED_EDGES_SQL,
    "undirected_edges": UNDIRECTED_EDGES_SQL,
    "multigraph_edges": MULTIGRAPH_EDGES_SQL,
    "self_loop_pairs": SELF_LOOP_PAIRS_SQL,
    "bidirectional_pairs": BIDIRECTIONAL_PAIRS_SQL,
    "station_aliases": STATION_ALIASES_SQL,
    "name_variants": NAME_VARIANTS_SQL,
    "network_counts": NETWORK_COUNTS_SQL,
    "station_degrees": STATION_DEGREES_SQL,
    "multigraph_degrees": MULTIGRAPH_DEGREES_SQL,
    "isolated_stations": ISOLATED_STATIONS_SQL,
    "isolated_stations_multigraph": ISOLATED_STATIONS_MULTIGRAPH_SQL,
    "degree_by_spelling": DEGREE_BY_SPELLING_SQL,
    "dangling_stations": DANGLING_STATIONS_SQL,
    "degree_distribution": DEGREE_DISTRIBUTION_SQL,
    "interchange_stations": INTERCHANGE_STATIONS_SQL,
    "profile_counts": PROFILE_COUNTS_SQL,
    "busiest_stations": BUSIEST_STATIONS_SQL,
    "least_connected": LEAST_CONNECTED_SQL,
    "least_connected_multigraph": LEAST_CONNECTED_MULTIGRAPH_SQL,
    "top_in_degree": TOP_IN_DEGREE_SQL,
    "top_out_degree": TOP_OUT_DEGREE_SQL,
    "coordinate_conflicts": COORDINATE_CONFLICTS_SQL,
    "repeated_stops": REPEATED_STOPS_SQL,
    "stale_revisions": STALE_REVISIONS_SQL,
    "redelivered_revisions": REDELIVERED_REVISIONS_SQL,
    "stop_revisions_merge": STOP_REVISIONS_MERGE_SQL,
}
