import math

import duckdb

TABLES = ["trip_records", "trip_revisions", "trip_export_lines", "community_areas", "census_tracts", "rail_stops"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _is_float(v) -> bool:
    return isinstance(v, float)


def _close(a, b) -> bool:
    if _is_float(a) or _is_float(b):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def _rows_close(x, y) -> bool:
    return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))


def _exact_part(row):
    """The row with floats blanked out: rows can only pair within one such group."""
    return repr(tuple("<float>" if _is_float(v) else v for v in row))


def _float_order(row):
    return tuple(("nan" if math.isnan(v) else round(v, 4)) if _is_float(v) else 0 for v in row)


def _group_matches(got, want) -> bool:
    g = sorted(got, key=lambda r: repr(_float_order(r)))
    w = sorted(want, key=lambda r: repr(_float_order(r)))
    if all(_rows_close(x, y) for x, y in zip(g, w)):
        return True
    unused = list(w)
    for x in g:
        hit = next((i for i, y in enumerate(unused) if _rows_close(x, y)), None)
        if hit is None:
            return False
        unused.pop(hit)
    return True


def same_rows(got, want) -> bool:
    """Row multisets equal, floats within reporting precision (1e-6)."""
    got = [tuple(r) for r in got]
    want = [tuple(r) for r in want]
    if len(got) != len(want):
        return False
    groups: dict[str, tuple[list, list]] = {}
    for r in got:
        groups.setdefault(_exact_part(r), ([], []))[0].append(r)
    for r in want:
        groups.setdefault(_exact_part(r), ([], []))[1].append(r)
    return all(len(g) == len(w) and _group_matches(g, w) for g, w in groups.values())
