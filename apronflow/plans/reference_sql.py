"""Reference SQL (DuckDB dialect) stating what the jobs return.

These are deliberately naive formulations, independent of the Spark plans:
plain window functions over whole callsigns, a recursive ``UNION`` for the
queue closure, a point-in-polygon test by joining every point with every
polygon edge.  They run over views named after the raw tables and serve as
test oracles at small scale.
"""

from __future__ import annotations

# Deduplicated positions: first arrival per (t, f_id).
POSITIONS = """
positions_dedup AS (
  SELECT t, trk, ssr, x, y, fl, gs, heading, f_id, mode_s FROM (
    SELECT *, row_number() OVER (PARTITION BY t, f_id ORDER BY src_file, line_no) AS rn FROM positions)
  WHERE rn = 1)"""

# Zone rings from the catalogue documents and the drawn red zones.
ZONES = """
zone_kv AS (
  SELECT doc_name, unnest(map_keys(m)) AS name, unnest(map_values(m)) AS v
  FROM (SELECT doc_name, CAST(body::JSON AS MAP(VARCHAR, JSON)) AS m FROM zone_docs)),
zone_catalogue AS (
  SELECT doc_name, name, ring_no, ring FROM (
    SELECT doc_name, name, 0 AS ring_no, TRY_CAST(v AS DOUBLE[][]) AS ring FROM zone_kv
    WHERE json_type(v -> 0 -> 0) <> 'ARRAY'
    UNION ALL
    SELECT doc_name, name, (generate_subscripts(rings, 1) - 1) AS ring_no, unnest(rings) AS ring
    FROM (SELECT doc_name, name, TRY_CAST(v AS DOUBLE[][][]) AS rings FROM zone_kv
          WHERE json_type(v -> 0 -> 0) = 'ARRAY'))
  WHERE ring IS NOT NULL AND len(ring) > 0),
entities AS (SELECT DISTINCT ON (layer, ordinal) * FROM drawing_entities ORDER BY layer, ordinal),
red_zones AS (
  SELECT printf('red_zone_%02d', row_number() OVER (ORDER BY ordinal) - 1) AS name,
         list_transform(points, lambda p: [round_even(p.x, 3), round_even(p.y, 3)]) AS ring
  FROM entities WHERE layer = 'STAND_AREAS' AND points IS NOT NULL AND len(points) >= 3),
all_rings AS (
  SELECT row_number() OVER () AS ring_id, name, ring FROM (
    SELECT name, ring FROM zone_catalogue UNION ALL SELECT name, ring FROM red_zones)),
ring_edges AS (
  SELECT ring_id, name, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2
  FROM (SELECT ring_id, name, ring, unnest(generate_series(1, len(ring))) AS i FROM all_rings))"""

# Every deduplicated position with the sorted set of zones containing it.
TAGGED = """
point_ring AS (
  SELECT p.t, p.f_id, e.ring_id, e.name,
         bool_or(((x2 - x1) * (p.y - y1) - (y2 - y1) * (p.x - x1)) = 0
                 AND p.x BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND p.y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
         sum(CASE WHEN (y1 > p.y) <> (y2 > p.y)
                   AND p.x < x1 + (p.y - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS n_cross
  FROM positions_dedup p CROSS JOIN ring_edges e
  GROUP BY p.t, p.f_id, e.ring_id, e.name),
inside AS (SELECT t, f_id, name FROM point_ring WHERE on_edge OR n_cross % 2 = 1),
tagged AS (
  SELECT p.t, p.f_id, p.x, p.y, p.gs,
         list_sort(list_distinct(
           coalesce((SELECT list(i.name) FROM inside i WHERE i.t = p.t AND i.f_id = p.f_id), [])
           || CASE WHEN p.gs >= 205 THEN ['air'] ELSE [] END)) AS locs
  FROM positions_dedup p)"""

# Queue closure: slow points linked within 150 m at the same second.
QUEUES = """
slow AS (
  SELECT t, f_id, x, y, locs,
         list_sort(list_distinct(list_transform(
           list_filter(locs, lambda l: regexp_matches(l, '^(.+)_threshold(_.*)?$')),
           lambda l: regexp_extract(l, '^(.+)_threshold(_.*)?$', 1)))) AS seeds
  FROM tagged WHERE gs <= 15),
links AS (
  SELECT a.t, a.f_id AS src, b.f_id AS dst FROM slow a JOIN slow b
  ON a.t = b.t AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 22500),
reach(t, src, dst) AS (
  SELECT t, src, dst FROM links
  UNION
  SELECT r.t, r.src, l.dst FROM reach r JOIN links l ON r.t = l.t AND r.dst = l.src),
queues AS (
  SELECT r.t, r.src AS f_id,
         list_sort(list_distinct(flatten(list(s.seeds)))) AS queue,
         count(*) AS component_size
  FROM reach r JOIN slow s ON s.t = r.t AND s.f_id = r.dst
  GROUP BY r.t, r.src)"""

# Tracks, state changes and runs.
RUNS = """
with_queue AS (
  SELECT g.t, g.f_id, g.x, g.y, g.gs, g.locs, coalesce(q.queue, []) AS queue
  FROM tagged g LEFT JOIN queues q ON q.t = g.t AND q.f_id = g.f_id),
gaps AS (
  SELECT *, epoch(t)::BIGINT - epoch(lag(t) OVER (PARTITION BY f_id ORDER BY t))::BIGINT AS gap
  FROM with_queue),
tracks AS (
  SELECT *, max(CASE WHEN gap IS NULL OR gap >= 1800 THEN epoch(t)::BIGINT END)
              OVER (PARTITION BY f_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS track_start
  FROM gaps),
contacts AS (
  SELECT *, f_id || '_' || track_start::VARCHAR AS f_id_sep,
         CASE WHEN gap IS NULL OR gap >= 1800 THEN 0 ELSE gap - 1 END AS s_last_contact,
         lag(locs) OVER (PARTITION BY f_id, track_start ORDER BY t) AS prev_locs,
         lag(queue) OVER (PARTITION BY f_id, track_start ORDER BY t) AS prev_queue,
         lag(t) OVER (PARTITION BY f_id, track_start ORDER BY t) AS prev_t
  FROM tracks),
flagged AS (
  SELECT *, max(CASE WHEN prev_t IS NULL OR locs IS DISTINCT FROM prev_locs
                          OR queue IS DISTINCT FROM prev_queue THEN t END)
              OVER (PARTITION BY f_id_sep ORDER BY t ROWS UNBOUNDED PRECEDING) AS run_t
  FROM contacts),
state_runs AS (
  SELECT f.t, f.f_id, f.f_id_sep, f.locs, f.queue, f.x, f.y, f.gs, f.s_last_contact,
         sum(f.s_last_contact) OVER (PARTITION BY f.f_id_sep, f.run_t) AS s_missed
  FROM flagged f QUALIFY f.t = f.run_t)"""

# Edge events and movement classification.
MOVEMENTS = """
run_flags AS (
  SELECT *, len(list_filter(locs, lambda l: contains(l, 'rwy'))) > 0 AS r,
         len(list_filter(locs, lambda l: contains(l, 'red_zone'))) > 0 AS z,
         len(list_filter(locs, lambda l: contains(l, 'air'))) > 0 AS a
  FROM state_runs),
run_prev AS (
  SELECT *, lag(r) OVER w AS pr, lag(z) OVER w AS pz, lag(a) OVER w AS pa, lag(locs) OVER w AS plocs,
         lead(t) OVER w AS next_t
  FROM run_flags WINDOW w AS (PARTITION BY f_id_sep ORDER BY t)),
run_events AS (
  SELECT *, pr IS NOT NULL AND pr AND NOT r AND NOT a AS runway_out,
         pr IS NOT NULL AND NOT pz AND z AS red_zone_in,
         pr IS NOT NULL AND (NOT pr OR pa) AND r AND NOT a AS runway_in,
         pr IS NOT NULL AND pz AND NOT z AS red_zone_out,
         substr(list_filter(list_sort(locs), lambda l: starts_with(l, 'rwy_'))[1], 5) AS rwy_here,
         substr(list_filter(list_sort(plocs), lambda l: starts_with(l, 'rwy_'))[1], 5) AS rwy_prev,
         substr(list_filter(list_sort(locs), lambda l: starts_with(l, 'red_zone_'))[1], 10) AS rz_here,
         substr(list_filter(list_sort(plocs), lambda l: starts_with(l, 'red_zone_'))[1], 10) AS rz_prev
  FROM run_prev),
track_events AS (
  SELECT f_id_sep,
         min(CASE WHEN runway_out THEN t END) AS t_rwy_out,
         min(CASE WHEN red_zone_in THEN t END) AS t_rz_in,
         max(CASE WHEN runway_in THEN t END) AS t_rwy_in,
         max(CASE WHEN red_zone_out THEN t END) AS t_rz_out
  FROM run_events GROUP BY f_id_sep),
typed AS (
  SELECT *, CASE WHEN t_rwy_out < t_rz_in AND t_rz_out < t_rwy_in THEN 'double'
                 WHEN t_rwy_out < t_rz_in THEN 'arr'
                 WHEN t_rz_out < t_rwy_in THEN 'dep' END AS type
  FROM track_events),
movement_classes AS (
  SELECT y.f_id_sep, y.type,
         CASE WHEN y.type = 'arr' THEN y.t_rwy_out WHEN y.type = 'dep' THEN y.t_rz_out END AS t_taxi_start,
         CASE WHEN y.type = 'arr' THEN y.t_rz_in WHEN y.type = 'dep' THEN y.t_rwy_in END AS t_taxi_end,
         CASE WHEN y.type = 'arr' THEN er.rwy_prev WHEN y.type = 'dep' THEN er.rwy_here END AS rwy,
         CASE WHEN y.type = 'arr' THEN ez.rz_here WHEN y.type = 'dep' THEN ez.rz_prev END AS red_zone,
         CASE WHEN y.type IN ('arr', 'dep') THEN er.s_missed END AS s_missed_rwy,
         CASE WHEN y.type IN ('arr', 'dep') THEN ez.s_missed END AS s_missed_red_zone
  FROM typed y
  LEFT JOIN run_events er ON er.f_id_sep = y.f_id_sep
       AND er.t = CASE WHEN y.type = 'arr' THEN y.t_rwy_out WHEN y.type = 'dep' THEN y.t_rwy_in END
  LEFT JOIN run_events ez ON ez.f_id_sep = y.f_id_sep
       AND ez.t = CASE WHEN y.type = 'arr' THEN y.t_rz_in WHEN y.type = 'dep' THEN y.t_rz_out END),
movements AS (
  SELECT f_id_sep, type, t_taxi_start, t_taxi_end,
         (epoch(t_taxi_end) - epoch(t_taxi_start))::INTEGER AS t_taxi, rwy, red_zone,
         s_missed_rwy, s_missed_red_zone
  FROM movement_classes),
dwell_keys AS (
  SELECT f_id_sep, unnest(list_distinct(locs || list_transform(queue, lambda q: q || '_queue'))) AS key,
         epoch(next_t)::BIGINT - epoch(t)::BIGINT AS dur
  FROM run_prev WHERE next_t IS NOT NULL),
dwell AS (
  SELECT f_id_sep, key, sum(dur) AS secs FROM dwell_keys GROUP BY f_id_sep, key)"""



def _typed_log_block() -> str:
    """The typed change log: 51 ';'-separated fields, 33 kept."""
    from apronflow.sources.flight_log import FIELDS, LOG_COLUMNS, LONG_FIELDS, TIME_FIELDS

    def expr(name: str) -> str:
        p = f"p[{FIELDS.index(name) + 1}]"
        if name in TIME_FIELDS:
            return (f"CASE WHEN regexp_full_match({p}, '-?[0-9]{{1,18}}') AND {p}::BIGINT >= 31536000 "
                    f"THEN to_timestamp({p}::BIGINT) END AS {name}")
        if name in LONG_FIELDS:
            return f"CASE WHEN regexp_full_match({p}, '-?[0-9]{{1,18}}') THEN {p}::BIGINT END AS {name}"
        return f"NULLIF({p}, '') AS {name}"
    cols = ",\n    ".join(expr(c) for c in LOG_COLUMNS[2:])
    return f"""
typed_log AS (
  SELECT src_file, line_no,
    {cols}
  FROM (SELECT src_file, line_no, string_split(replace(line, ' ', ''), ';') AS p FROM flight_log
        WHERE length(line) - length(replace(line, ';', '')) >= 50))"""


TYPED_LOG = _typed_log_block()

# Aircraft types: last loaded row per designator plus the land-plane flag.
TYPES = """
type_lookup AS (
  SELECT designator, manufacturer, model, description, engine_type, engine_count, wtc, landplane FROM (
    SELECT *, row_number() OVER (PARTITION BY designator ORDER BY load_order DESC) AS rn,
           coalesce(bool_or(description = 'LandPlane') OVER (PARTITION BY designator), false) AS landplane
    FROM aircraft_types WHERE designator IS NOT NULL)
  WHERE rn = 1)"""

# Debounced, flagged change log.
CLEAN_LOG = r"""
debounced AS (
  SELECT * EXCLUDE (nt) FROM (
    SELECT *, lead(t) OVER (PARTITION BY sfplid, acid ORDER BY t, src_file, line_no) AS nt
    FROM typed_log WHERE t IS NOT NULL)
  WHERE nt IS NULL OR epoch(nt) - epoch(t) > 2),
clean_log AS (
  SELECT d.*, coalesce(tl.landplane, false) AS landplane,
         coalesce(d.acid = d.reg, false) OR coalesce('N' || d.acid = d.reg, false)
           OR coalesce(regexp_matches(d.depGnr, 'A[1-2]\d|GD|GL|HG'), false)
           OR coalesce(regexp_matches(d.arrGnr, 'A[1-2]\d|GD|GL|HG'), false) AS civ_reg_gnr,
         (CASE WHEN d.adep IS NULL OR d.dest IS NULL THEN NULL
               WHEN d.adep = 'QHUB' AND d.dest = 'QHUB' THEN 3 WHEN d.adep = 'QHUB' THEN 0
               WHEN d.dest = 'QHUB' THEN 1 ELSE 2 END)::INTEGER AS dep_arr,
         NOT (coalesce(d.adep = 'QHUB', false) <> coalesce(d.dest = 'QHUB', false)) AS local,
         coalesce(d.tobt, d.eobt, d.sobt) AS obt_predict, coalesce(d.slot, d.eta) AS at_predict
  FROM debounced d LEFT JOIN type_lookup tl ON tl.designator = d.actype)"""

# Flights and their versions with validity ranges.
VERSIONS = """
plan_rows AS (
  SELECT *, lag(t) OVER (PARTITION BY sfplid, acid ORDER BY t, src_file, line_no) AS pt FROM clean_log),
plan_starts AS (
  SELECT sfplid, acid, t AS st FROM plan_rows WHERE pt IS NULL OR epoch(t) - epoch(pt) >= 28800),
flown_events AS (
  SELECT sfplid, acid, atd AS ev, max(t) AS last_t FROM clean_log
  WHERE adep = 'QHUB' AND atd IS NOT NULL GROUP BY sfplid, acid, atd
  UNION
  SELECT sfplid, acid, ata AS ev, max(t) AS last_t FROM clean_log
  WHERE dest = 'QHUB' AND ata IS NOT NULL GROUP BY sfplid, acid, ata),
flown AS (
  SELECT f.sfplid, f.acid, f.last_t,
         (SELECT max(s.st) FROM plan_starts s WHERE s.sfplid IS NOT DISTINCT FROM f.sfplid
            AND s.acid IS NOT DISTINCT FROM f.acid AND s.st <= f.last_t) AS first_t,
         coalesce(f.sfplid::VARCHAR, '') || '_' || coalesce(f.acid, '') || '_' || epoch(f.ev)::BIGINT::VARCHAR
           AS flt_sep_id
  FROM flown_events f),
flown_rows AS (
  SELECT c.*, true AS flown, f.flt_sep_id, f.first_t AS flt_sep_first, f.last_t AS flt_sep_last
  FROM clean_log c JOIN flown f ON c.sfplid IS NOT DISTINCT FROM f.sfplid AND c.acid IS NOT DISTINCT FROM f.acid
   AND c.t BETWEEN f.first_t AND f.last_t),
leftover AS (
  SELECT c.* FROM clean_log c WHERE NOT EXISTS (
    SELECT 1 FROM flown f WHERE c.sfplid IS NOT DISTINCT FROM f.sfplid AND c.acid IS NOT DISTINCT FROM f.acid
      AND c.t BETWEEN f.first_t AND f.last_t)),
leftover_sessions AS (
  SELECT *, max(CASE WHEN pt2 IS NULL OR epoch(t) - epoch(pt2) >= 28800 THEN t END)
              OVER (PARTITION BY sfplid, acid ORDER BY t, src_file, line_no ROWS UNBOUNDED PRECEDING) AS sess_id
  FROM (SELECT *, lag(t) OVER (PARTITION BY sfplid, acid ORDER BY t, src_file, line_no) AS pt2 FROM leftover)),
cancelled AS (
  SELECT * EXCLUDE (pt2, sess_id), false AS flown,
         coalesce(sfplid::VARCHAR, '') || '_' || coalesce(acid, '') || '_'
           || epoch(max(t) OVER (PARTITION BY sfplid, acid, sess_id))::BIGINT::VARCHAR || '_DNF' AS flt_sep_id,
         min(t) OVER (PARTITION BY sfplid, acid, sess_id) AS flt_sep_first,
         max(t) OVER (PARTITION BY sfplid, acid, sess_id) AS flt_sep_last
  FROM leftover_sessions),
versions_raw AS (
  SELECT DISTINCT * FROM (SELECT * FROM flown_rows UNION ALL BY NAME SELECT * FROM cancelled)),
versions AS (
  SELECT *, t AS valid_from,
         coalesce(lead(t) OVER (PARTITION BY flt_sep_id ORDER BY t, src_file, line_no), t) AS valid_to
  FROM versions_raw),
eligible AS (
  SELECT * FROM versions WHERE flown AND landplane AND NOT local AND NOT civ_reg_gnr AND dep_arr = 0),
anchors AS (
  SELECT flt_sep_id, max(acid) AS acid, max(asrt) AS t0_predict, max(flt_sep_first) AS flt_sep_first,
         max(flt_sep_last) AS flt_sep_last, max(CASE WHEN t = flt_sep_last THEN trwy END) AS final_trwy
  FROM eligible GROUP BY flt_sep_id)"""

_VARIABLES = ("1005 t_hour, 1006 f_type, 2001 rvr5000_1000, 2003 rvr1500_300, 2004 rvr550_200, 2005 rvr350, "
              "2011 rvrcat, 3001 wind_dir, 3002 wind_dir_std, 3011 wind_spd, 3012 wind_spd_std, "
              "3021 wind_stoten, 4001 temp, 4011 dew, 5001 snow, 5002 snow_heavy, 5011 rain_cool, 5021 cb, "
              "5031 lightning, 6001 rvr5000_2000")
_VARS = [(int(c), n) for c, n in (v.split() for v in _VARIABLES.split(", "))]


def _forecast_block() -> str:
    codes = ", ".join(str(c) for c, _ in _VARS)
    wide = ",\n         ".join(f"max(CASE WHEN \"row\" = {c} THEN NULLIF(value, '') END) AS {n}" for c, n in _VARS)
    typed = ",\n         ".join(
        n if n in ("f_type", "rvrcat") else
        f"CASE WHEN regexp_full_match({n}, '-?[0-9]{{1,18}}') THEN {n}::BIGINT END AS {n}"
        for _, n in _VARS)
    return f"""
fc_meta AS (
  SELECT id,
    coalesce(try_strptime(t_start_short, '%d/%m/%Y %H:%M:%S'), try_strptime(t_start_short, '%d/%m/%Y')) AS t_start_short,
    coalesce(try_strptime(t_publ_short, '%d/%m/%Y %H:%M:%S'), try_strptime(t_publ_short, '%d/%m/%Y')) AS t_publ_short,
    coalesce(try_strptime(t_publ_long, '%d/%m/%Y %H:%M:%S'), try_strptime(t_publ_long, '%d/%m/%Y')) AS t_publ_long
  FROM weather_meta WHERE id >= 37882),
fc_values AS (
  SELECT DISTINCT id, "row", data FROM weather_values WHERE data IS NOT NULL AND "row" IN ({codes})),
fc_rejected AS (
  SELECT m.id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM fc_values v WHERE v.id = m.id) THEN 'no data'
         WHEN NOT EXISTS (SELECT 1 FROM fc_values v WHERE v.id = m.id AND v."row" = 1005) THEN 'no time row'
         WHEN NOT EXISTS (SELECT 1 FROM fc_values v WHERE v.id = m.id AND v."row" = 1006) THEN 'no type row'
    END AS reason
  FROM fc_meta m),
fc_cells AS (
  SELECT id, "row", unnest(string_split(data, ' ')) AS value,
         generate_subscripts(string_split(data, ' '), 1) - 1 AS pos
  FROM fc_values),
fc_wide AS (
  SELECT id, pos,
         {wide}
  FROM fc_cells GROUP BY id, pos),
fc_typed AS (
  SELECT id, pos,
         {typed}
  FROM fc_wide),
fc_steps AS (
  SELECT s.*, m.t_start_short, m.t_publ_short, m.t_publ_long,
         s.t_hour - coalesce(lag(s.t_hour) OVER (PARTITION BY s.id ORDER BY s.pos), hour(m.t_start_short)) AS off0
  FROM fc_typed s JOIN fc_meta m ON m.id = s.id JOIN fc_rejected r ON r.id = s.id
  WHERE r.reason IS NULL AND s.t_hour IS NOT NULL),
fc_timed AS (
  SELECT *, t_start_short + to_hours((sum(CASE WHEN off0 < 0 THEN off0 + 24 ELSE off0 END)
              OVER (PARTITION BY id ORDER BY pos ROWS UNBOUNDED PRECEDING))::BIGINT) AS t
  FROM fc_steps),
forecasts AS (
  SELECT id AS forecast_id, t,
         CASE f_type WHEN 'k' THEN t_publ_short WHEN 'l' THEN t_publ_long END AS t_publish,
         coalesce(make_timestamp((epoch_us(lag(t) OVER w) + epoch_us(t)) // 2),
                  t - to_minutes(CASE f_type WHEN 'k' THEN 30 WHEN 'l' THEN 90 ELSE 0 END)) AS valid_from,
         coalesce(make_timestamp((epoch_us(lead(t) OVER w) + epoch_us(t)) // 2),
                  t + to_minutes(CASE f_type WHEN 'k' THEN 30 WHEN 'l' THEN 90 ELSE 0 END)) AS valid_to,
         f_type, rvr5000_1000, rvr1500_300, rvr550_200, rvr350, rvrcat, wind_dir, wind_dir_std, wind_spd,
         wind_spd_std, CASE WHEN wind_stoten = -99 THEN wind_spd ELSE wind_stoten END AS wind_stoten,
         temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000
  FROM fc_timed WINDOW w AS (PARTITION BY id ORDER BY pos)
  QUALIFY t >= TIMESTAMP '2005-01-01'
      AND (CASE f_type WHEN 'k' THEN t_publ_short WHEN 'l' THEN t_publ_long END) >= TIMESTAMP '2005-01-01')"""


FORECASTS = _forecast_block()

RUNWAY_PLANS = r"""
rp_repaired AS (
  SELECT *, CASE WHEN p2 = '0000-UFN' THEN '0000-2359'
                 WHEN regexp_full_match(p2, '[0-2]\d00-UFN')
                   THEN substr(p2, 1, 2) || '00-' || lpad((substr(p2, 1, 2)::INT - 1)::VARCHAR, 2, '0') || '59'
                 WHEN regexp_full_match(p2, '[0-2]\d[0-5]\d-UFN')
                   THEN substr(p2, 1, 4) || '-' || lpad((substr(p2, 1, 4)::INT - 1)::VARCHAR, 4, '0')
                 ELSE p2 END AS p3
  FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(period, '--', '-', 'g'),
                    '=', '-', 'g'), '^[ -]+|[ -]+$', '', 'g'), '([0-2]\d[0-5]\d)([0-2]\d[0-5]\d)', '\1-\2', 'g') AS p2
        FROM runway_forms)),
rp_good AS (
  SELECT *, (substr(p3, 6, 2)::INT * 60 + substr(p3, 8, 2)::INT) - (substr(p3, 1, 2)::INT * 60 + substr(p3, 3, 2)::INT) AS d0
  FROM rp_repaired WHERE regexp_full_match(p3, '[0-2]\d[0-5]\d-[0-2]\d[0-5]\d')),
rp_cells AS (
  SELECT form_timestamp AS t_publish, start AS valid_from,
         start + to_minutes(CASE WHEN d0 < 0 THEN d0 + 1440 ELSE d0 END) AS valid_to, wfs_id, form_id, mas_datetime,
         coalesce(plr1, '-') AS plr1, coalesce(plr2, '-') AS plr2, coalesce(ptr1, '-') AS ptr1, coalesce(ptr2, '-') AS ptr2,
         coalesce(alr1, '-') AS alr1, coalesce(alr2, '-') AS alr2, coalesce(atr1, '-') AS atr1, coalesce(atr2, '-') AS atr2
  FROM rp_good),
rp_ranked AS (
  SELECT *, (plr1 = '-')::INT + (plr2 = '-')::INT + (ptr1 = '-')::INT + (ptr2 = '-')::INT + (alr1 = '-')::INT
            + (alr2 = '-')::INT + (atr1 = '-')::INT + (atr2 = '-')::INT AS n_blank FROM rp_cells),
rp_first AS (
  SELECT * FROM rp_ranked QUALIFY row_number() OVER (PARTITION BY t_publish, valid_from
    ORDER BY wfs_id, n_blank, mas_datetime NULLS LAST, form_id) = 1),
runway_plans AS (
  SELECT t_publish, valid_from, valid_to, wfs_id, form_id, plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2
  FROM rp_first QUALIFY row_number() OVER (PARTITION BY t_publish, valid_to
    ORDER BY wfs_id, n_blank, mas_datetime NULLS LAST, form_id) = 1)"""

_WEATHER = ("rvr5000_1000, rvr1500_300, rvr550_200, rvr350, rvrcat, wind_dir, wind_dir_std, wind_spd, "
            "wind_spd_std, wind_stoten, temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000")
_RUNWAYS = "plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2"

DEPARTURES = f"""
dep_tracks AS (
  SELECT *, regexp_extract(f_id_sep, '^(.*)_(-?[0-9]+)$', 1) AS callsign,
         to_timestamp(regexp_extract(f_id_sep, '^(.*)_(-?[0-9]+)$', 2)::BIGINT) AS track_start
  FROM movements WHERE type = 'dep' AND t_taxi IS NOT NULL),
matched AS (
  SELECT a.flt_sep_id, m.f_id_sep, a.t0_predict, a.final_trwy, m.rwy, m.red_zone, m.t_taxi, m.t_taxi_start,
         m.t_taxi_end, m.s_missed_rwy, m.s_missed_red_zone
  FROM anchors a JOIN dep_tracks m ON m.callsign = a.acid AND m.track_start >= a.flt_sep_first
       AND m.track_start < a.flt_sep_last AND list_contains(string_split(m.rwy, '/'), a.final_trwy)
  WHERE a.t0_predict IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.flt_sep_id ORDER BY m.track_start DESC, m.f_id_sep) = 1),
probes AS (
  SELECT * FROM (
    SELECT m.flt_sep_id, h.horizon, m.t0_predict - to_minutes(h.horizon) AS t_predict, v.trwy, v.actype,
           v.obt_predict, v.depGnr AS depgnr, v.sid, v.center_crossing
    FROM matched m CROSS JOIN (VALUES (0), (30), (120), (180)) AS h(horizon)
    JOIN eligible v ON v.flt_sep_id = m.flt_sep_id AND v.valid_from <= m.t0_predict - to_minutes(h.horizon)
         AND m.t0_predict - to_minutes(h.horizon) < v.valid_to
    QUALIFY row_number() OVER (PARTITION BY m.flt_sep_id, h.horizon ORDER BY v.valid_from DESC, v.src_file, v.line_no) = 1)
  WHERE obt_predict IS NOT NULL),
traffic AS (
  SELECT p.flt_sep_id, p.horizon,
         CASE WHEN count(v.t) > 0 THEN count(v.t) FILTER (WHERE v.civ_reg_gnr) END AS n_civil,
         CASE WHEN count(v.t) > 0 THEN count(v.t) FILTER (WHERE NOT v.civ_reg_gnr AND v.dep_arr = 0) END AS n_dep,
         CASE WHEN count(v.t) > 0 THEN count(v.t) FILTER (WHERE NOT v.civ_reg_gnr AND v.dep_arr = 1) END AS n_arr
  FROM probes p LEFT JOIN versions v ON v.valid_from <= p.t_predict AND p.t_predict < v.valid_to
       AND abs(epoch(CASE WHEN v.dep_arr = 0 THEN v.obt_predict WHEN v.dep_arr = 1 THEN v.at_predict END)
               - epoch(p.obt_predict)) <= 600
  GROUP BY p.flt_sep_id, p.horizon),
weather AS (
  SELECT p.flt_sep_id, p.horizon, {", ".join("f." + c for c in _WEATHER.split(", "))}
  FROM probes p LEFT JOIN forecasts f ON f.t_publish <= p.t_predict AND f.valid_from <= p.obt_predict
       AND p.obt_predict < f.valid_to
  QUALIFY row_number() OVER (PARTITION BY p.flt_sep_id, p.horizon ORDER BY f.forecast_id DESC NULLS LAST, f.t DESC) = 1),
runway AS (
  SELECT p.flt_sep_id, p.horizon, {", ".join("r." + c for c in _RUNWAYS.split(", "))}
  FROM probes p LEFT JOIN runway_plans r ON r.t_publish <= p.t_predict AND r.valid_from <= p.obt_predict
       AND p.obt_predict < r.valid_to
  QUALIFY row_number() OVER (PARTITION BY p.flt_sep_id, p.horizon
                             ORDER BY r.t_publish DESC NULLS LAST, r.wfs_id DESC, r.form_id DESC) = 1),
dwell_maps AS (
  SELECT f_id_sep, map_from_entries(list({{'key': key, 'value': secs}} ORDER BY key)) AS t_spent
  FROM dwell GROUP BY f_id_sep),
departures AS (
  SELECT p.flt_sep_id, p.horizon, p.t_predict, m.t0_predict, m.f_id_sep, m.final_trwy, m.rwy, m.red_zone,
         m.t_taxi, m.t_taxi_start, m.t_taxi_end, m.s_missed_rwy, m.s_missed_red_zone, dm.t_spent, p.trwy,
         p.actype, p.obt_predict, p.depgnr, p.sid, p.center_crossing, tr.n_civil, tr.n_dep, tr.n_arr, tl.wtc,
         {", ".join("w." + c for c in _WEATHER.split(", "))},
         {", ".join("r." + c for c in _RUNWAYS.split(", "))},
         dayofyear(timezone('Europe/Amsterdam', p.t_predict))::INTEGER AS local_doy,
         dayofweek(timezone('Europe/Amsterdam', p.t_predict))::INTEGER AS local_dow,
         (hour(timezone('Europe/Amsterdam', p.t_predict)) * 60
          + minute(timezone('Europe/Amsterdam', p.t_predict)))::INTEGER AS local_mod,
         weekofyear(timezone('Europe/Amsterdam', p.t_predict))::INTEGER AS local_week
  FROM probes p JOIN matched m ON m.flt_sep_id = p.flt_sep_id
  LEFT JOIN dwell_maps dm ON dm.f_id_sep = m.f_id_sep
  LEFT JOIN traffic tr ON tr.flt_sep_id = p.flt_sep_id AND tr.horizon = p.horizon
  LEFT JOIN weather w ON w.flt_sep_id = p.flt_sep_id AND w.horizon = p.horizon
  LEFT JOIN runway r ON r.flt_sep_id = p.flt_sep_id AND r.horizon = p.horizon
  LEFT JOIN type_lookup tl ON tl.designator = p.actype)"""

TRAINING = r"""
cohort AS (
  SELECT * REPLACE (CASE WHEN center_crossing <> '-' AND trwy = '36L' THEN center_crossing END AS center_crossing)
  FROM departures
  WHERE temp >= 3 AND NULLIF(regexp_extract(depgnr, '[A-Za-z]+', 0), '') <> 'S'
    AND s_missed_rwy = 0 AND s_missed_red_zone = 0),
cohort_ext AS (
  SELECT *, CASE WHEN center_crossing IS NOT NULL THEN trwy || '_' || center_crossing ELSE trwy END AS trwy_ext
  FROM cohort),
training AS (
  SELECT *, CASE WHEN pos <= (n * 7) // 10 THEN 'TRAIN' WHEN pos <= (n * 17) // 20 THEN 'VALIDATE'
                 ELSE 'TEST' END AS dtype
  FROM (SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY t_predict, flt_sep_id) AS pos,
               count(*) OVER (PARTITION BY horizon) AS n FROM cohort_ext))"""

# Baselines fitted at horizon 30 on TRAIN and VALIDATE rows.
BASELINES = """
fit30 AS (SELECT * FROM training WHERE horizon = 30 AND dtype IN ('TRAIN', 'VALIDATE')),
mean_pred AS (
  SELECT t.flt_sep_id, t.horizon, t.dtype, t.t_taxi AS y, (SELECT avg(t_taxi) FROM fit30) AS y_hat FROM training t),
lvl1 AS (SELECT depgnr, trwy_ext, wtc, avg(t_taxi) AS m FROM fit30 GROUP BY ALL),
lvl2 AS (SELECT trwy_ext, wtc, avg(t_taxi) AS m FROM fit30 GROUP BY ALL),
backoff_pred AS (
  SELECT t.flt_sep_id, t.horizon, t.dtype, t.t_taxi AS y,
         coalesce(l1.m, l2.m, (SELECT avg(t_taxi) FROM fit30)) AS y_hat,
         CASE WHEN l1.m IS NOT NULL THEN 1 WHEN l2.m IS NOT NULL THEN 2
              WHEN (SELECT count(*) FROM fit30) > 0 THEN 3 END AS level
  FROM training t
  LEFT JOIN lvl1 l1 ON l1.depgnr = t.depgnr AND l1.trwy_ext = t.trwy_ext AND l1.wtc = t.wtc
  LEFT JOIN lvl2 l2 ON l2.trwy_ext = t.trwy_ext AND l2.wtc = t.wtc)"""

FLIGHTS = (TYPED_LOG, TYPES, CLEAN_LOG, VERSIONS)

def _with(*blocks: str) -> str:
    return "WITH RECURSIVE " + ",".join(b.strip("\n") for b in blocks)


SURFACE = (POSITIONS, ZONES, TAGGED, QUEUES, RUNS, MOVEMENTS)
PIPELINE = SURFACE + FLIGHTS + (FORECASTS, RUNWAY_PLANS, DEPARTURES, TRAINING)
THROUGH_DEPARTURES = PIPELINE[:-1]

INGEST_POSITIONS_SQL = _with(POSITIONS) + "\nSELECT * FROM positions_dedup"
ZONE_CATALOGUE_SQL = _with(ZONES) + """
SELECT doc_name, name, ring_no::INTEGER AS ring_no,
       list_transform(ring, lambda p: {'x': p[1], 'y': p[2]}) AS ring FROM zone_catalogue"""
RED_ZONES_SQL = _with(ZONES) + """
SELECT name, list_transform(ring, lambda p: {'x': p[1], 'y': p[2]}) AS ring FROM red_zones"""
POLYLINE_SEGMENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (layer, ordinal) * FROM drawing_entities ORDER BY layer, ordinal)
SELECT layer, ordinal, (i - 1)::INTEGER AS seg_no, points[i].x AS x1, points[i].y AS y1,
       points[i + 1].x AS x2, points[i + 1].y AS y2
FROM (SELECT layer, ordinal, points, unnest(generate_series(1, len(points) - 1)) AS i
      FROM e WHERE points IS NOT NULL AND len(points) >= 2)"""
AIRCRAFT_TYPES_SQL = """
SELECT designator, manufacturer, model, description, engine_type, engine_count, wtc, landplane FROM (
  SELECT *, row_number() OVER (PARTITION BY designator ORDER BY load_order DESC) AS rn,
         coalesce(bool_or(description = 'LandPlane') OVER (PARTITION BY designator), false) AS landplane
  FROM aircraft_types WHERE designator IS NOT NULL)
WHERE rn = 1"""
TAGGED_POSITIONS_SQL = _with(POSITIONS, ZONES, TAGGED) + "\nSELECT t, f_id, x, y, gs, locs FROM tagged"
RUNWAY_QUEUES_SQL = _with(POSITIONS, ZONES, TAGGED, QUEUES) + """
SELECT s.t, s.f_id, coalesce(q.queue, []) AS queue, coalesce(q.component_size, 1) AS component_size
FROM slow s LEFT JOIN queues q ON q.t = s.t AND q.f_id = s.f_id"""
STATE_RUNS_SQL = _with(POSITIONS, ZONES, TAGGED, QUEUES, RUNS) + "\nSELECT * FROM state_runs"
MOVEMENT_CLASSES_SQL = _with(*SURFACE) + "\nSELECT * FROM movements"
DWELL_TIMES_SQL = _with(*SURFACE) + """
SELECT f_id_sep, map_from_entries(list({'key': key, 'value': secs} ORDER BY key)) AS t_spent
FROM dwell GROUP BY f_id_sep"""
MEAN_TAXI_OUT_SQL = _with(*SURFACE) + """
SELECT rwy, count(*) AS n, avg(t_taxi) AS mean_t_taxi
FROM movements WHERE type = 'dep' AND t_taxi IS NOT NULL GROUP BY rwy"""
MOVEMENT_CENSUS_SQL = _with(*SURFACE) + """
SELECT type, count(DISTINCT f_id_sep) AS n_tracks,
       count(DISTINCT regexp_extract(f_id_sep, '^(.*)_(-?[0-9]+)$', 1)) AS n_callsigns
FROM movements GROUP BY type"""

FLIGHT_LOG_SQL = _with(TYPED_LOG) + "\nSELECT * FROM typed_log"
CLEAN_LOG_SQL = _with(TYPED_LOG, TYPES, CLEAN_LOG) + "\nSELECT * FROM clean_log"
FLIGHT_VERSIONS_SQL = _with(*FLIGHTS) + "\nSELECT * FROM versions"
ANCHORS_SQL = _with(*FLIGHTS) + "\nSELECT * FROM anchors"
FORECASTS_SQL = _with(FORECASTS) + "\nSELECT * FROM forecasts"
RUNWAY_PLANS_SQL = _with(RUNWAY_PLANS) + "\nSELECT * FROM runway_plans"
MATCH_TRACKS_SQL = _with(*THROUGH_DEPARTURES) + "\nSELECT * FROM matched"
HORIZON_PROBES_SQL = _with(*THROUGH_DEPARTURES) + "\nSELECT * FROM probes"
TRAFFIC_COUNTS_SQL = _with(*THROUGH_DEPARTURES) + "\nSELECT * FROM traffic"
LATEST_WEATHER_SQL = _with(*THROUGH_DEPARTURES) + "\nSELECT * FROM weather"
LATEST_RUNWAY_PLAN_SQL = _with(*THROUGH_DEPARTURES) + "\nSELECT * FROM runway"
DEPARTURES_SQL = _with(*THROUGH_DEPARTURES) + "\nSELECT * FROM departures"
TRAINING_SET_SQL = _with(*PIPELINE) + """
SELECT flt_sep_id, horizon, t_predict, dtype, t_taxi, n_civil, n_dep, n_arr, rvr5000_1000, rvr1500_300,
       rvr550_200, rvr350, wind_dir_std, wind_spd, wind_spd_std, wind_stoten, temp, dew, snow, snow_heavy,
       rain_cool, cb, lightning, rvr5000_2000, trwy, trwy_ext, center_crossing, actype, depgnr, sid, wtc, rvrcat,
       wind_dir::VARCHAR AS wind_dir, plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2,
       local_doy::VARCHAR AS local_doy, local_dow::VARCHAR AS local_dow, local_mod::VARCHAR AS local_mod,
       local_week::VARCHAR AS local_week
FROM training"""
MEAN_BASELINE_SQL = _with(*PIPELINE, BASELINES) + "\nSELECT * FROM mean_pred"
BACKOFF_MEANS_SQL = _with(*PIPELINE, BASELINES) + "\nSELECT * FROM backoff_pred"
EVALUATE_SQL = _with(*PIPELINE, BASELINES) + """
SELECT horizon, count(*) AS n, sqrt(avg((y_hat - y) * (y_hat - y))) AS rmse, avg(abs(y_hat - y)) AS mae,
       100 * avg(CASE WHEN abs(y_hat - y) < 120 THEN 1 ELSE 0 END) AS pct_120,
       100 * avg(CASE WHEN abs(y_hat - y) < 300 THEN 1 ELSE 0 END) AS pct_300,
       100 * avg(CASE WHEN abs(y_hat - y) < 420 THEN 1 ELSE 0 END) AS pct_420
FROM backoff_pred WHERE dtype = 'TEST' AND y IS NOT NULL AND y_hat IS NOT NULL GROUP BY horizon"""

_NO_WEATHER = " AND ".join(f"{c} IS NULL" for c in _WEATHER.split(", "))
_NO_RUNWAY = " AND ".join(f"{c} IS NULL" for c in _RUNWAYS.split(", "))
RUNWAY_MISMATCHES_SQL = _with(*THROUGH_DEPARTURES) + """
SELECT horizon, count(*) AS n_rows,
       count(*) FILTER (WHERE trwy IS NOT NULL AND NOT coalesce(list_contains(string_split(rwy, '/'), trwy), false))
         AS n_trwy_mismatch,
       count(*) FILTER (WHERE final_trwy IS NOT NULL
                        AND NOT coalesce(list_contains(string_split(rwy, '/'), final_trwy), false)) AS n_final_mismatch
FROM departures GROUP BY horizon"""
MISSING_ENRICHMENT_SQL = _with(*THROUGH_DEPARTURES) + f"""
SELECT horizon, count(*) AS n_rows, count(*) FILTER (WHERE {_NO_WEATHER}) AS n_no_weather,
       count(*) FILTER (WHERE {_NO_RUNWAY}) AS n_no_runway_plan,
       count(*) FILTER (WHERE ({_NO_WEATHER}) AND ({_NO_RUNWAY})) AS n_no_both
FROM departures GROUP BY horizon"""
OWN_QUEUE_TIME_SQL = _with(*THROUGH_DEPARTURES) + """
SELECT flt_sep_id, horizon, trwy, t_taxi, coalesce(t_spent[trwy || '_queue'], 0) AS own_queue_s
FROM departures"""
HORIZON_COVERAGE_SQL = _with(*THROUGH_DEPARTURES) + """
SELECT h.horizon, (SELECT count(DISTINCT flt_sep_id) FROM matched) AS n_matched,
       count(DISTINCT p.flt_sep_id) AS n_covered,
       (SELECT count(DISTINCT flt_sep_id) FROM matched) - count(DISTINCT p.flt_sep_id) AS n_missing
FROM (VALUES (0), (30), (120), (180)) AS h(horizon) LEFT JOIN probes p ON p.horizon = h.horizon
GROUP BY h.horizon"""

ERROR_DISTRIBUTION_SQL = _with(*PIPELINE, BASELINES) + """,
errs AS (SELECT horizon, dtype, y_hat - y AS e FROM backoff_pred WHERE y IS NOT NULL AND y_hat IS NOT NULL),
quart AS (
  SELECT horizon, dtype, count(*) AS n, quantile_cont(e, 0.25) AS q1, quantile_cont(e, 0.5) AS median,
         quantile_cont(e, 0.75) AS q3
  FROM errs GROUP BY horizon, dtype),
whisk AS (
  SELECT q.horizon, q.dtype, q.n, q.q1, q.median, q.q3,
         min(x.e) FILTER (WHERE x.e >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower,
         max(x.e) FILTER (WHERE x.e <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper
  FROM quart q JOIN errs x ON x.horizon = q.horizon AND x.dtype = q.dtype
  GROUP BY q.horizon, q.dtype, q.n, q.q1, q.median, q.q3)
SELECT w.*, (SELECT count(*) FROM errs x WHERE x.horizon = w.horizon AND x.dtype = w.dtype
                                          AND (x.e < w.lower OR x.e > w.upper)) AS n_outliers
FROM whisk w"""
WIDEN_DWELL_SQL = _with(*THROUGH_DEPARTURES) + """
SELECT flt_sep_id, horizon, coalesce(t_spent['09_queue'], 0) AS "09_queue",
       coalesce(t_spent['18R_queue'], 0) AS "18R_queue", coalesce(t_spent['27_queue'], 0) AS "27_queue",
       coalesce(t_spent['36L_queue'], 0) AS "36L_queue"
FROM departures WHERE horizon = 0"""

RUNWAY_CONFLICTS_SQL = _with(*SURFACE) + """,
timed AS (
  SELECT f_id_sep, t, coalesce(next_t, t) AS until, locs, row_number() OVER (PARTITION BY f_id_sep ORDER BY t) AS k
  FROM run_prev),
on_runway AS (SELECT *, unnest(list_filter(locs, lambda l: starts_with(l, 'rwy_'))) AS zone FROM timed),
islands AS (SELECT *, k - row_number() OVER (PARTITION BY f_id_sep, zone ORDER BY k) AS island FROM on_runway),
stays AS (
  SELECT f_id_sep, substr(zone, 5) AS rwy, min(t) AS a, max(until) AS b FROM islands GROUP BY f_id_sep, zone, island)
SELECT x.rwy, x.f_id_sep AS first_track, y.f_id_sep AS second_track, y.a AS t_start, least(x.b, y.b) AS t_end,
       (epoch(least(x.b, y.b)) - epoch(y.a))::BIGINT AS s_overlap,
       EXISTS (SELECT 1 FROM timed r WHERE r.f_id_sep IN (x.f_id_sep, y.f_id_sep) AND list_contains(r.locs, 'air')
                 AND r.t < least(x.b, y.b) AND r.until > y.a) AS fast
FROM stays x JOIN stays y ON x.rwy = y.rwy AND x.f_id_sep <> y.f_id_sep
 AND (x.a < y.a OR x.a = y.a AND x.f_id_sep < y.f_id_sep) AND y.a < x.b AND y.a < y.b"""
PLAN_GATE_HOLDS_SQL = _with(*SURFACE) + """,
taxied AS (
  SELECT m.*, coalesce((
    SELECT sum(epoch(r.next_t) - epoch(r.t)) FROM run_prev r
    WHERE r.f_id_sep = m.f_id_sep AND r.t >= m.t_taxi_start AND r.t < m.t_taxi_end
      AND list_has_any(r.queue, string_split(m.rwy, '/'))), 0)::BIGINT AS s_queue
  FROM movements m WHERE m.type = 'dep'),
freed AS (
  SELECT d.*, (SELECT floor(avg(o.t_taxi - o.s_queue)) FROM taxied o
               WHERE o.rwy IS NOT DISTINCT FROM d.rwy AND o.red_zone IS NOT DISTINCT FROM d.red_zone
                 AND o.t_taxi_end < d.t_taxi_start)::BIGINT AS s_free
  FROM taxied d),
held AS (SELECT *, CASE WHEN s_free IS NULL THEN 0 ELSE greatest(0, t_taxi - s_free) END::BIGINT AS s_held FROM freed)
SELECT f_id_sep, rwy, red_zone, t_taxi_start, t_taxi_end, s_queue, s_free, t_taxi_start + to_seconds(s_held) AS t_release,
       s_held, least(s_held, s_queue) AS s_saved, s_held - least(s_held, s_queue) AS s_late
FROM held"""

# The newest value that a flight's eligible versions state.
_BOTH_WAYS = """
both_ways AS (
  SELECT *, CASE dep_arr WHEN 0 THEN 'dep' ELSE 'arr' END AS type FROM versions
  WHERE flown AND landplane AND NOT local AND NOT civ_reg_gnr AND dep_arr IN (0, 1))"""


def _newest(dep: str, arr: str) -> str:
    value = f"CASE type WHEN 'dep' THEN {dep} ELSE {arr} END"
    return f"(list({value} ORDER BY t DESC, src_file DESC, line_no DESC) FILTER (WHERE {value} IS NOT NULL))[1]"


FLIGHT_TIMELINE_SQL = _with(*SURFACE, *FLIGHTS, _BOTH_WAYS) + f""",
logged AS (
  SELECT flt_sep_id, type, max(acid) AS acid, max(flt_sep_first) AS a, max(flt_sep_last) AS b,
         {_newest('aobt', 'aibt')} AS stand_log, {_newest('atd', 'ata')} AS runway_log, {_newest('trwy', 'lrwy')} AS rwy_log
  FROM both_ways GROUP BY flt_sep_id, type),
seen AS (
  SELECT type, f_id_sep, rwy AS rwy_seen, regexp_extract(f_id_sep, '^(.*)_(-?[0-9]+)$', 1) AS callsign,
         to_timestamp(regexp_extract(f_id_sep, '^(.*)_(-?[0-9]+)$', 2)::BIGINT) AS s,
         CASE type WHEN 'dep' THEN t_taxi_start ELSE t_taxi_end END AS stand_seen,
         CASE type WHEN 'dep' THEN t_taxi_end ELSE t_taxi_start END AS runway_seen
  FROM movements WHERE type IN ('dep', 'arr'))
SELECT l.flt_sep_id, l.type, l.acid, f_id_sep, rwy_log, rwy_seen, stand_log, stand_seen, runway_log, runway_seen,
       (epoch(stand_seen) - epoch(stand_log))::BIGINT AS d_stand, (epoch(runway_seen) - epoch(runway_log))::BIGINT AS d_runway
FROM logged l LEFT JOIN seen ON seen.type = l.type AND callsign = l.acid AND s >= l.a AND s < l.b AND runway_log IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.flt_sep_id, l.type ORDER BY abs(epoch(runway_seen) - epoch(runway_log)), s DESC) = 1"""
ESTIMATE_ACCURACY_SQL = _with(*FLIGHTS, _BOTH_WAYS) + f""",
events AS (SELECT flt_sep_id, type, {_newest('aobt', 'ata')} AS actual FROM both_ways GROUP BY flt_sep_id, type),
errors AS (
  SELECT e.type, h.horizon, e.flt_sep_id, (
    SELECT max(epoch(CASE v.type WHEN 'dep' THEN v.obt_predict ELSE v.at_predict END) - epoch(e.actual)) FROM both_ways v
    WHERE v.flt_sep_id = e.flt_sep_id AND v.type = e.type AND v.valid_from <= e.actual - to_minutes(h.horizon)
      AND e.actual - to_minutes(h.horizon) < v.valid_to) AS e
  FROM events e CROSS JOIN (VALUES (0), (30), (120), (180)) AS h(horizon) WHERE e.actual IS NOT NULL)
SELECT type, horizon, count(*) AS n_flights, count(e) AS n_known, avg(e) AS mean_error, avg(abs(e)) AS mae,
       100 * avg(CASE WHEN abs(e) <= 600 THEN 1 WHEN e IS NOT NULL THEN 0 END) AS pct_600
FROM errors GROUP BY type, horizon"""
QUEUE_EFFECT_SQL = _with(*PIPELINE, BASELINES) + """,
own_queue AS (
  SELECT flt_sep_id, horizon, trwy, t_predict, t_taxi_end, coalesce(t_spent[trwy || '_queue'], 0) AS own FROM departures),
rows_ AS (
  SELECT b.horizon, b.dtype, b.y, b.y - b.y_hat AS error, q.own, coalesce((
    SELECT avg(o.own) FROM own_queue o WHERE o.horizon = 0 AND o.trwy = q.trwy
      AND o.t_taxi_end > q.t_predict - INTERVAL 60 MINUTE AND o.t_taxi_end < q.t_predict), 0) AS recent
  FROM backoff_pred b JOIN own_queue q ON q.flt_sep_id = b.flt_sep_id AND q.horizon = b.horizon
  WHERE b.y IS NOT NULL AND b.y_hat IS NOT NULL)
SELECT horizon, dtype, count(*) AS n, avg(own) AS mean_own, avg(recent) AS mean_recent,
       CASE WHEN min(own) < max(own) AND min(y) < max(y) THEN corr(own, y) END AS own_taxi,
       CASE WHEN min(own) < max(own) AND min(error) < max(error) THEN corr(own, error) END AS own_error,
       CASE WHEN min(recent) < max(recent) AND min(y) < max(y) THEN corr(recent, y) END AS recent_taxi,
       CASE WHEN min(recent) < max(recent) AND min(error) < max(error) THEN corr(recent, error) END AS recent_error
FROM rows_ GROUP BY horizon, dtype"""

ORACLES: dict[str, str] = {
    "ingest_positions": INGEST_POSITIONS_SQL,
    "load_zone_catalogue": ZONE_CATALOGUE_SQL,
    "polylines_to_zones": RED_ZONES_SQL,
    "polyline_segments": POLYLINE_SEGMENTS_SQL,
    "load_aircraft_types": AIRCRAFT_TYPES_SQL,
    "tag_zones": TAGGED_POSITIONS_SQL,
    "runway_queues": RUNWAY_QUEUES_SQL,
    "build_state_runs": STATE_RUNS_SQL,
    "classify_movements": MOVEMENT_CLASSES_SQL,
    "zone_dwell_times": DWELL_TIMES_SQL,
    "mean_taxi_out_by_runway": MEAN_TAXI_OUT_SQL,
    "movement_census": MOVEMENT_CENSUS_SQL,
    "ingest_flight_log": FLIGHT_LOG_SQL,
    "clean_flight_log": CLEAN_LOG_SQL,
    "build_flight_versions": FLIGHT_VERSIONS_SQL,
    "departure_anchors": ANCHORS_SQL,
    "build_forecasts": FORECASTS_SQL,
    "build_runway_plans": RUNWAY_PLANS_SQL,
    "match_tracks": MATCH_TRACKS_SQL,
    "horizon_probes": HORIZON_PROBES_SQL,
    "traffic_counts": TRAFFIC_COUNTS_SQL,
    "latest_weather": LATEST_WEATHER_SQL,
    "latest_runway_plan": LATEST_RUNWAY_PLAN_SQL,
    "build_departures": DEPARTURES_SQL,
    "build_training_set": TRAINING_SET_SQL,
    "mean_baseline": MEAN_BASELINE_SQL,
    "backoff_means": BACKOFF_MEANS_SQL,
    "runway_mismatches": RUNWAY_MISMATCHES_SQL,
    "missing_enrichment": MISSING_ENRICHMENT_SQL,
    "own_queue_time": OWN_QUEUE_TIME_SQL,
    "horizon_coverage": HORIZON_COVERAGE_SQL,
    "widen_dwell": WIDEN_DWELL_SQL,
    "runway_conflicts": RUNWAY_CONFLICTS_SQL,
    "plan_gate_holds": PLAN_GATE_HOLDS_SQL,
    "flight_timeline": FLIGHT_TIMELINE_SQL,
    "estimate_accuracy": ESTIMATE_ACCURACY_SQL,
    "queue_effect": QUEUE_EFFECT_SQL,
}
