"""Plain-SQL statements of what the main jobs compute, for cross-checking.

They run on any SQL engine with struct field access (tested with DuckDB) over
tables registered under their names (``rp_events``, ``runs``, ...).  Each is
written independently of the DataFrame code, with the same order of floating
point operations, so both give the same doubles.  Literals carry an exponent
so that they are doubles rather than decimals.
"""

from __future__ import annotations

from diffract.config import DEFAULT_OPTICS, DIAGONALS, STANDARD_CUTS, TIME_ORIGIN


def sql_double(value: float) -> str:
    """A double literal (with an exponent, so never read as a decimal)."""
    text = repr(float(value))
    return text if ("e" in text or "inf" in text or "nan" in text) else f"{text}e0"


_N, _F = DEFAULT_OPTICS.L_2_N, DEFAULT_OPTICS.L_2_F
_RN, _RF = DEFAULT_OPTICS.R_2_N, DEFAULT_OPTICS.R_2_F


def staged_cte(diagonal: str = "d45b_56t", name: str = "staged", source: str = "rp_events") -> str:
    """Every event row with the diagonal's pots under role names and the step
    flags ``left_ok``, ``right_ok`` and ``coincident``."""
    pots = dict(zip(("L_1_F", "L_2_N", "L_2_F", "R_1_F", "R_2_N", "R_2_F"), DIAGONALS[diagonal]))
    t = {role: f"track_rp_{pot}_" for role, pot in pots.items()}
    return f"""
{name} AS (
  SELECT event_id, file_id, event_info_, trigger_data_,
         event_info_.run_no AS run_no,
         event_info_.event_no AS event_no,
         event_info_."timestamp" AS raw_timestamp,
         event_info_."timestamp" - {TIME_ORIGIN} AS "timestamp",
         {t['L_1_F']} AS L_1_F, {t['L_2_N']} AS L_2_N, {t['L_2_F']} AS L_2_F,
         {t['R_1_F']} AS R_1_F, {t['R_2_N']} AS R_2_N, {t['R_2_F']} AS R_2_F,
         coalesce(CAST({t['L_1_F']}.valid AS INTEGER) + CAST({t['L_2_N']}.valid AS INTEGER)
                  + CAST({t['L_2_F']}.valid AS INTEGER) >= 2, false) AS left_ok,
         coalesce(CAST({t['R_1_F']}.valid AS INTEGER) + CAST({t['R_2_N']}.valid AS INTEGER)
                  + CAST({t['R_2_F']}.valid AS INTEGER) >= 2, false) AS right_ok,
         coalesce({t['L_2_N']}.valid, false) AND coalesce({t['L_2_F']}.valid, false)
           AND coalesce({t['R_2_N']}.valid, false) AND coalesce({t['R_2_F']}.valid, false) AS coincident
  FROM {source}
)"""


def distilled_cte(diagonal: str = "d45b_56t", name: str = "distilled", source: str = "rp_events") -> str:
    """Distilled rows: both arms with two of three valid pots (a NULL flag drops
    the row) and all four reconstruction pots valid."""
    return (
        staged_cte(diagonal, f"{name}_staged", source)
        + f""",
{name} AS (
  SELECT * EXCLUDE (left_ok, right_ok, coincident) FROM {name}_staged
  WHERE left_ok AND right_ok AND coincident
)"""
    )


DISTILLED_CTE = distilled_cte()

_ALL8 = (
    "L_2_N.x IS NOT NULL AND L_2_N.y IS NOT NULL AND L_2_F.x IS NOT NULL AND L_2_F.y IS NOT NULL "
    "AND R_2_N.x IS NOT NULL AND R_2_N.y IS NOT NULL AND R_2_F.x IS NOT NULL AND R_2_F.y IS NOT NULL"
)


def _arm(near: str, far: str, on, of, sign: str) -> dict[str, str]:
    dx = f"({sql_double(on.v_x)} * {sql_double(of.L_x)} - {sql_double(of.v_x)} * {sql_double(on.L_x)})"
    dy = f"({sql_double(on.v_y)} * {sql_double(of.L_y)} - {sql_double(of.v_y)} * {sql_double(on.L_y)})"
    th_x = f"({sql_double(on.v_x)} * {far}.x - {sql_double(of.v_x)} * {near}.x) / {dx}"
    vtx_x = f"({near}.x * {sql_double(of.L_x)} - {far}.x * {sql_double(on.L_x)}) / {dx}"
    th_y = f"({near}.y / {sql_double(on.L_y)} + {far}.y / {sql_double(of.L_y)}) / 2e0"
    vtx_y = f"({near}.y * {sql_double(of.L_y)} - {far}.y * {sql_double(on.L_y)}) / {dy}"
    if sign == "-":
        th_x, th_y = f"-({th_x})", f"-({th_y})"
    return {"th_x": th_x, "th_y": th_y, "vtx_x": vtx_x, "vtx_y": vtx_y}


_LEFT = _arm("L_2_N", "L_2_F", _N, _F, "-")
_RIGHT = _arm("R_2_N", "R_2_F", _RN, _RF, "+")


def kinematics_cte(source: str, name: str = "kin") -> str:
    """The 17 kinematics columns added to ``source`` (NULL when any of the eight
    coordinates is NULL), default optics, p = 6500 GeV."""
    arms = ",\n".join(
        [f"    CASE WHEN {_ALL8} THEN {e} END AS left_{k}" for k, e in _LEFT.items()]
        + [f"    CASE WHEN {_ALL8} THEN {e} END AS right_{k}" for k, e in _RIGHT.items()]
    )
    return f"""
{name}_arms AS (
  SELECT *,
{arms}
  FROM {source}
),
{name}_dbl AS (
  SELECT *,
    (left_th_x + right_th_x) / 2e0 AS double_th_x,
    (left_th_y + right_th_y) / 2e0 AS double_th_y,
    (left_vtx_x + right_vtx_x) / 2e0 AS double_vtx_x,
    (left_vtx_y + right_vtx_y) / 2e0 AS double_vtx_y
  FROM {name}_arms
),
{name} AS (
  SELECT *,
    sqrt(double_th_x * double_th_x + double_th_y * double_th_y) AS th,
    atan2(double_th_y, double_th_x) AS phi,
    6500e0 * 6500e0 * double_th_x * double_th_x AS t_x,
    6500e0 * 6500e0 * double_th_y * double_th_y AS t_y,
    6500e0 * 6500e0 * double_th_x * double_th_x + 6500e0 * 6500e0 * double_th_y * double_th_y AS t
  FROM {name}_dbl
)"""


KINEMATICS_CTE = DISTILLED_CTE + "," + kinematics_cte("distilled")


def _residual(cut) -> str:
    def q(name: str) -> str:
        parts = [p.strip() for p in name.split(" - ")]
        return parts[0] if len(parts) == 1 else f"({parts[0]} - {parts[1]})"

    return f"{sql_double(cut.a)} * {q(cut.qa)} + {sql_double(cut.b)} * {q(cut.qb)} + {sql_double(cut.c)}"


def _pass(res: str, si: float, n_sigma: float = 4.0) -> str:
    return f"coalesce(NOT isnan({res}) AND abs({res}) <= {sql_double(n_sigma)} * {sql_double(si)}, false)"


def flagged_cte(source: str, name: str = "flagged") -> str:
    """Residuals r1, r2, r7 and flags cut1, cut2, cut7 added to a kinematics CTE."""
    resid = ",\n".join(f"    {_residual(c)} AS r{c.cut_id}" for c in STANDARD_CUTS)
    flags = ",\n".join(f"    {_pass(f'r{c.cut_id}', c.si)} AS cut{c.cut_id}" for c in STANDARD_CUTS)
    return f"""
{name}_resid AS (
  SELECT *,
{resid}
  FROM {source}
),
{name} AS (
  SELECT *,
{flags}
  FROM {name}_resid
)"""


# Distilled rows with kinematics, residuals r1, r2, r7 and flags cut1, cut2, cut7.
FLAGGED_CTE = KINEMATICS_CTE + "," + flagged_cte("kin")

# Every raw row with role columns, step flags, kinematics and cut flags.
STAGED_FLAGGED_CTE = staged_cte() + "," + kinematics_cte("staged", "staged_kin") + "," + flagged_cte("staged_kin", "sflag")


def dense_histogram_sql(value: str, bins: int, low: float, high: float, source: str, counts: dict[str, str]) -> str:
    """SQL for a dense histogram of ``value`` over ``source`` with conditional counts."""
    span = f"({sql_double(high)} - {sql_double(low)})"
    width = f"({span} / {bins})"
    bin_expr = (
        f"CASE WHEN {value} IS NULL OR isnan(CAST({value} AS DOUBLE)) THEN {bins + 1} "
        f"WHEN CAST({value} AS DOUBLE) < {sql_double(low)} THEN -1 "
        f"WHEN CAST({value} AS DOUBLE) >= {sql_double(high)} THEN {bins} "
        f"ELSE least(CAST(floor({bins} * (CAST({value} AS DOUBLE) - {sql_double(low)}) / {span}) AS BIGINT), {bins - 1}) END"
    )
    count_cols = ",\n    ".join(
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS {name}" for name, cond in counts.items()
    )
    zero_cols = ",\n  ".join(f"coalesce(c.{name}, 0) AS {name}" for name in counts)
    return f"""
binned AS (
  SELECT {bin_expr} AS bin, * FROM {source}
),
counted AS (
  SELECT bin,
    {count_cols}
  FROM binned GROUP BY bin
),
slots AS (
  SELECT CAST(range AS BIGINT) AS bin FROM range(-1, {bins + 2})
)
SELECT
  CASE WHEN s.bin = -1 THEN 'underflow' WHEN s.bin = {bins} THEN 'overflow'
       WHEN s.bin = {bins + 1} THEN 'missing' ELSE 'bin' END AS slot,
  s.bin,
  CASE WHEN s.bin >= 0 AND s.bin < {bins} THEN {sql_double(low)} + s.bin * {width} END AS low,
  CASE WHEN s.bin >= 0 AND s.bin < {bins} THEN {sql_double(low)} + (s.bin + 1) * {width} END AS high,
  {zero_cols}
FROM slots s LEFT JOIN counted c ON s.bin = c.bin
ORDER BY s.bin"""



def bin_sql(value: str, bins: int, low: float, high: float) -> str:
    """Slot number of ``value`` (NaN/NULL, underflow, overflow, in range)."""
    v = f"CAST({value} AS DOUBLE)"
    span = f"({sql_double(high)} - {sql_double(low)})"
    return (
        f"CASE WHEN {value} IS NULL OR isnan({v}) THEN {bins + 1} "
        f"WHEN {v} < {sql_double(low)} THEN -1 "
        f"WHEN {v} >= {sql_double(high)} THEN {bins} "
        f"ELSE least(CAST(floor({bins} * ({v} - {sql_double(low)}) / {span}) AS BIGINT), {bins - 1}) END"
    )


def keyed_histogram_sql(
    source: str,
    keys: list[str],
    value: str,
    bins: int,
    low: float,
    high: float,
    counts: dict[str, str],
    groups: str | None = None,
    prefix: str = "h",
) -> str:
    """CTEs ending in ``<prefix>`` = a dense histogram per key group of ``source``.

    ``groups`` is a query giving the key groups that get all slots; by default
    the groups present in ``source``.
    """
    key_list = ", ".join(keys)
    width = f"(({sql_double(high)} - {sql_double(low)}) / {bins})"
    count_cols = ",\n    ".join(
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS {name}" for name, cond in counts.items()
    )
    zero_cols = ",\n  ".join(f"coalesce(c.{name}, 0) AS {name}" for name in counts)
    groups = groups or f"SELECT DISTINCT {key_list} FROM {source}"
    join_keys = " AND ".join(f"s.{k} IS NOT DISTINCT FROM c.{k}" for k in keys) + " AND s.bin = c.bin"
    return f"""
{prefix}_binned AS (
  SELECT {key_list}, {bin_sql(value, bins, low, high)} AS bin, * EXCLUDE ({key_list}) FROM {source}
),
{prefix}_counted AS (
  SELECT {key_list}, bin,
    {count_cols}
  FROM {prefix}_binned GROUP BY {key_list}, bin
),
{prefix}_groups AS ({groups}),
{prefix} AS (
  SELECT {", ".join(f"s.{k}" for k in keys)},
    CASE WHEN s.bin = -1 THEN 'underflow' WHEN s.bin = {bins} THEN 'overflow'
         WHEN s.bin = {bins + 1} THEN 'missing' ELSE 'bin' END AS slot,
    s.bin,
    CASE WHEN s.bin >= 0 AND s.bin < {bins} THEN {sql_double(low)} + s.bin * {width} END AS low,
    CASE WHEN s.bin >= 0 AND s.bin < {bins} THEN {sql_double(low)} + (s.bin + 1) * {width} END AS high,
    {zero_cols}
  FROM (SELECT *, CAST(unnest(range(-1, {bins + 2})) AS BIGINT) AS bin FROM {prefix}_groups) s
  LEFT JOIN {prefix}_counted c ON {join_keys}
)"""
