"""Clustering, whitening and the web archive against brute force, on made-up vectors and pages."""

import gzip
import hashlib
import re

import numpy as np
import pytest
import pyspark.sql.functions as F

from arrearscope.llm import archive, centroids, spectrum, whitening

VECTORS = "vec_id long, embedding array<float>, x int, cluster string, label int"


def vector_rows(size=3):
    pick = np.random.default_rng(4)
    found = [(i, [float(np.float32(c)) for c in pick.normal(0, 0.1, size)], 1, "x", None) for i in range(90)]
    found += [(100 + i, found[7][1], 1, None, 2) for i in range(40)]  # one vector many times
    odd = [None, [], [0.5] * (size + 1), [None] + [0.1] * (size - 1), [float("nan")] * size, [float("inf")] * size]
    return found + [(200 + i, vector, 1, "x", None) for i, vector in enumerate(odd)] + [(None, [0.25] * size, 1, "x", 1)]


def usable(rows, size=3):
    return {r[0]: [int(np.floor(256 * c)) for c in r[1]] for r in rows
            if r[1] and len(r[1]) == size and all(c is not None and np.isfinite(c) for c in r[1])}


@pytest.mark.parametrize("seed", range(5))
def test_nearest_centroid_with_ties(seed):
    pick = np.random.default_rng(seed)
    for _ in range(40):
        x, c = pick.integers(-3, 4, (30, 2)), pick.integers(-3, 4, (pick.integers(1, 9), 2))
        every = ((x[:, None] - c[None]) ** 2).sum(2)
        cluster, distance = centroids.nearest(x, c)
        assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_clusters_match_brute_force(spark):
    rows = vector_rows()
    points = usable(rows)
    ids = sorted(points, key=lambda i: (i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest()))
    middle = np.array([points[i] for i in ids[:6]])
    x = np.array([points[i] for i in ids])
    for _ in range(5):
        chosen = ((x[:, None] - middle) ** 2).sum(2).argmin(1)
        middle = np.array([x[chosen == k].sum(0) // (chosen == k).sum() if (chosen == k).any() else middle[k]
                           for k in range(6)])
    every = ((x[:, None] - middle) ** 2).sum(2)
    chosen, distance = every.argmin(1), every.min(1)
    expected = {i: (k, d, distance[chosen == k].sum(), distance.sum(),
                    hashlib.sha256(",".join(map(str, middle[k].tolist())).encode()).hexdigest())
                for i, k, d in zip(ids, chosen.tolist(), distance.tolist())}
    got = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), size=3, clusters=6)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected


def test_whitening_matches_float_decomposition(spark):
    rows = vector_rows()
    points = usable(rows)
    fit = np.unique(np.array(list(points.values())), axis=0)
    n, mean = len(fit), fit.mean(0)
    variance = (fit - mean).T @ (fit - mean) / n
    values, axes = np.linalg.eigh(variance)
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5), size=3, components=2).collect()
    assert len(got) == 2 * len(points)
    signs = {}
    for r in got:
        k = -r.component
        white = (np.array(points[r.vec_id]) - mean) @ axes[:, k] / np.sqrt(values[k])
        assert abs(abs(white) - abs(r.whitened)) < 1e-9
        if abs(white) > 1e-6:
            assert signs.setdefault(k, white * r.whitened > 0) == (white * r.whitened > 0)
        assert r.n == n and r.identity_error < 1e-9 and abs(r.explained - values[k] / values.sum()) < 1e-12
        assert r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(points[r.vec_id], fit.sum(0)))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame(vector_rows(), VECTORS)
    for some, clustered, components in ((table.limit(0), 0, 0), (table.where("embedding is null"), 0, 0),
                                        (table.where("vec_id between 100 and 109"), 10, 0),
                                        (table.where("vec_id in (1, 2)"), 2, 1)):
        assert centroids.cluster_vectors(some, size=3).count() == clustered
        assert whitening.whiten(some, size=3).count() == clustered * components


def test_repeated_eigenvalues_get_separate_vectors(spark):
    turn = [[2, -1, 2], [2, 2, -1], [-1, 2, 2]]  # three times a rotation
    matrix = [[sum(turn[i][k] * (7, 7, 2)[k] * turn[j][k] for k in range(3)) for j in range(3)] for i in range(3)]
    sums = spectrum.symmetric_sums(spark, matrix)
    assert sums == [1, 9 * 16, 81 * (49 + 28), 729 * 98]
    values = spectrum.largest_eigenvalues(sums, 9)
    assert [round(float(v), 9) for v in values] == [63, 63, 18]
    found = spectrum.eigenvectors(matrix, values)
    assert np.allclose(found @ found.T, np.eye(3), atol=1e-14)
    assert np.allclose(np.array(matrix) @ found.T, found.T * [63, 63, 18], atol=1e-12)


PAGES = [(5, "http://a/1", "é" * 60, 1), (3, "http://a/2", "é" * 60, 1), (9, None, "é" * 60, 1), (4, "u\r\nX: y", "small", 1),
         (6, "u", "small", 1), (7, "u", None, 1), (8, "u", "", 1), (None, "u", "é" * 60, 1), (None, "u", "z" * 100, 1),
         (10, "u", "z" * 100, 1), (11, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n" * 9, 1), (12, "u", "z" * 99, 1),
         (13, "u", "z" * 99, 1), (5, "again", "other " * 40, 1)]


@pytest.mark.parametrize("share", [2, 100_000])
def test_archive_round_trip(spark, tmp_path, monkeypatch, share):
    monkeypatch.setattr(archive, "SHARE", share)
    base = str(tmp_path)
    spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int").repartition(3).write.parquet(
        f"{base}/pages.parquet")
    first = {}
    for page, _, html, _ in PAGES:
        data = (html or "").encode()
        if len(data) >= 100:
            first[data] = min(first.get(data, (True, 0)), (page is None, page or 0))
    expected = []
    for page, _, html, _ in PAGES:
        data = (html or "").encode()
        leads = len(data) < 100 or first[data] == (page is None, page or 0)
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "response" if leads else "revisit",
                         None if leads else first[data][1]))
    assert sorted(map(tuple, archive.archived_pages(spark, base).collect()), key=str) == sorted(expected, key=str)


def parse_warc(data):
    """A plain reader that goes by Content-Length."""
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)$", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        yield header.decode(), rest[:length].partition(b"\r\n\r\n")[2]
        data = rest[length + 4:]


def test_archive_as_warc_files(spark, tmp_path):
    folder = str(tmp_path / "archive")
    archive.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({p[2] or "" for p in PAGES})
    records = archive.read_archive(spark, folder)
    archive.export_warc(records, str(tmp_path / "warc"))
    read = [r for f in (tmp_path / "warc").glob("*.gz") for r in parse_warc(gzip.decompress(f.read_bytes()))]
    assert sorted(read) == sorted((r.header, bytes(r.payload) if "Type: response" in r.header else b"")
                                  for r in records.collect())


def test_empty_and_damaged_archives(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")
    archive.write_archive(pages.limit(0), str(tmp_path / "empty"))
    assert archive.read_archive(spark, str(tmp_path / "empty")).count() == 0
    archive.write_archive(pages, str(tmp_path / "whole"))
    spark.read.parquet(str(tmp_path / "whole/records")).write.parquet(str(tmp_path / "bad/records"))
    spark.read.parquet(str(tmp_path / "whole/payloads")).withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(
        str(tmp_path / "bad/payloads"))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, str(tmp_path / "bad")).collect()
