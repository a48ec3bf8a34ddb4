"""Polygon jobs against a brute-force geometry written with exact fractions."""

import math
import os
import random
from fractions import Fraction as Q

import pyarrow.parquet as pq
from biotope.plans import spatial
from conftest import data_dir


def _areas(base):
    t = pq.read_table(os.path.join(base, "areas.parquet")).to_pylist()
    return {a["area_id"]: [[[(Q(v["x"]), Q(v["y"])) for v in ring] for ring in part] for part in a["geom"]] for a in t}


def _on_segment(p, a, b):
    (px, py), (ax, ay), (bx, by) = p, a, b
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _crossings(p, ring):
    px, py = p
    inside = False
    for a, b in zip(ring, ring[1:]):
        (ax, ay), (bx, by) = a, b
        if (ay > py) != (by > py):
            x = ax + (py - ay) * (bx - ax) / (by - ay)
            if x > px:
                inside = not inside
    return inside


def _in_part(p, part):
    if any(_on_segment(p, a, b) for ring in part for a, b in zip(ring, ring[1:])):
        return True
    return _crossings(p, part[0]) and not any(_crossings(p, h) for h in part[1:])


def _segment_meets_rect(a, b, x0, y0, x1, y1):
    # clip the closed segment to the closed rectangle (Liang-Barsky)
    (ax, ay), (bx, by) = a, b
    t0, t1 = Q(0), Q(1)
    for p, q in ((-(bx - ax), ax - x0), (bx - ax, x1 - ax), (-(by - ay), ay - y0), (by - ay, y1 - ay)):
        if p == 0:
            if q < 0:
                return False
            continue
        r = q / p
        if p < 0:
            t0 = max(t0, r)
        else:
            t1 = min(t1, r)
        if t0 > t1:
            return False
    return True


def _grid1(base):
    g = [r for r in pq.read_table(os.path.join(base, "grids.parquet")).to_pylist() if r["grid_id"] == 1][0]
    dx, dy = Q(g["dx"]), Q(g["dy"])
    c0, c1 = math.floor(Q(g["xmin"]) / dx), math.ceil(Q(g["xmax"]) / dx) - 1
    r0, r1 = math.floor(Q(g["ymin"]) / dy), math.ceil(Q(g["ymax"]) / dy) - 1
    return dx, dy, c0, c1, r0, r1


def _area_cells(shape, grid):
    dx, dy, c0, c1, r0, r1 = grid
    nrows = r1 - r0 + 1
    xs = [v[0] for part in shape for ring in part for v in ring]
    ys = [v[1] for part in shape for ring in part for v in ring]
    out = set()
    for c in range(max(c0, math.floor(min(xs) / dx) - 1), min(c1, math.floor(max(xs) / dx) + 1) + 1):
        for r in range(max(r0, math.floor(min(ys) / dy) - 1), min(r1, math.floor(max(ys) / dy) + 1) + 1):
            x0, y0, x1, y1 = c * dx, r * dy, (c + 1) * dx, (r + 1) * dy
            centre = ((x0 + x1) / 2, (y0 + y1) / 2)
            hit = any(
                _segment_meets_rect(a, b, x0, y0, x1, y1) for part in shape for ring in part for a, b in zip(ring, ring[1:])
            ) or any(_in_part(centre, part) for part in shape)
            if hit:
                out.add((c - c0) * nrows + (r - r0) + 1)
    return out


def test_region_cells_match_brute_force(spark):
    base = data_dir("sf0.001")
    areas = _areas(base)
    grid = _grid1(base)
    cells = {a: _area_cells(s, grid) for a, s in areas.items()}
    regions = pq.read_table(os.path.join(base, "regions.parquet")).to_pylist()
    want = {(r["region_id"], c) for r in regions for c in cells[r["area_id"]]}
    got = {(r.region_id, r.cell) for r in spatial.region_cells_job(spark, base).collect()}
    assert got == want


def test_points_in_region_match_brute_force(spark):
    base = data_dir("sf0.001")
    areas = _areas(base)
    regions = pq.read_table(os.path.join(base, "regions.parquet")).to_pylist()
    members = {r["area_id"] for r in regions if r["region_id"] == 3}
    occ = spatial.Inputs(spark, base).occ.select("record_id", "lon", "lat").collect()
    want = {}
    for rec in occ:
        if rec.lon is None or rec.lat is None or math.isnan(rec.lon) or math.isnan(rec.lat):
            continue
        p = (Q(rec.lon), Q(rec.lat))
        hits = [a for a, shape in sorted(areas.items()) if any(_in_part(p, part) for part in shape)]
        if hits and hits[0] in members:
            want[rec.record_id] = hits[0]
    got = {r.record_id: r.area_id for r in spatial.points_in_region(spark, base).collect()}
    assert got == want


def test_continent_cells_and_region_universe_match_brute_force(spark):
    from biotope.plans import niche

    base = data_dir("sf0.001")
    areas = _areas(base)
    grid = _grid1(base)
    cells = {a: _area_cells(s, grid) for a, s in areas.items()}
    meta = pq.read_table(os.path.join(base, "areas.parquet")).to_pylist()
    want = {(m["continent"], c) for m in meta for c in cells[m["area_id"]]}
    got = {(r.continent, r.cell) for r in spatial.continent_region(spark, base).collect()}
    assert got == want
    regions = pq.read_table(os.path.join(base, "regions.parquet")).to_pylist()
    full = len({c for r in regions if r["region_id"] == 3 for c in cells[r["area_id"]]})
    sizes = {r.mode: r.n for r in niche.universe_size(spark, base).collect()}
    dx, dy, c0, c1, r0, r1 = grid
    assert sizes["full"] == full
    assert sizes["grid"] == (c1 - c0 + 1) * (r1 - r0 + 1)


def test_taxon_species_counts_match_brute_force(spark):
    base = data_dir("sf0.001")
    areas = _areas(base)
    regions = pq.read_table(os.path.join(base, "regions.parquet")).to_pylist()
    members = {r["area_id"] for r in regions if r["region_id"] == 1}
    occ = spatial.Inputs(spark, base).occ.select("lon", "lat", "kingdom", "family", "species").collect()
    want = {}
    for rec in occ:
        if rec.kingdom != "Animalia" or rec.family == "":
            continue
        if rec.lon is None or rec.lat is None or math.isnan(rec.lon) or math.isnan(rec.lat):
            continue
        p = (Q(rec.lon), Q(rec.lat))
        hits = [a for a, shape in sorted(areas.items()) if any(_in_part(p, part) for part in shape)]
        if hits and hits[0] in members:
            want.setdefault(rec.family, set())
            if rec.species != "":
                want[rec.family].add(rec.species)
    got = {r.family: r.species for r in spatial.taxon_species_counts(spark, base).collect()}
    assert got == {f: len(s) for f, s in want.items()}


def test_country_checklist_counts_located_records(spark):
    base = data_dir("sf0.001")
    occ = spatial.Inputs(spark, base).occ.where("species <> ''").collect()
    areas = _areas(base)
    want = {}
    for rec in occ:
        if rec.lon is None or rec.lat is None or math.isnan(rec.lon) or math.isnan(rec.lat):
            continue
        hits = [a for a, shape in sorted(areas.items()) if any(_in_part((Q(rec.lon), Q(rec.lat)), part) for part in shape)]
        if hits:
            head = rec.event_date.split("-")[0]
            want.setdefault((hits[0], rec.species), []).append(int(head) if head.isdigit() else None)
    got = {(r.area_id, r.species): (r.records, r.first_year, r.last_year) for r in spatial.country_checklist(spark, base).collect()}
    years = {k: [y for y in v if y is not None] for k, v in want.items()}
    assert got == {k: (len(v), min(years[k], default=None), max(years[k], default=None)) for k, v in want.items()}
