"""Exact Jaccard similarity self-join on word shingles, without materializing the matching pairs.

Shingles are ordered by corpus frequency, and sets with too many unique shingles are pruned early.
The rest are partitioned into cells of bounded size, with similar sets colocated. Each set is
compared within its own cell and against other cells where an index block passes the positional
filter. Each such task (a tile) returns only per-set link counts and a spanning forest.

When only connected components are needed, the sets in a large family (sets with the same blocking
key) are first verified against a pivot. Those similar to the pivot are already connected, so they
form a core whose internal pairs are never compared.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit

from marketlens.llm import arrays, documents
from marketlens.llm.bundles import Records, cogroup_repeated_records, unbundle
from marketlens.llm.set_relations import TokenSet, min_overlap, find_similar_sets
from marketlens.operators.components import find_connected_components
from marketlens.operators.keyed import (
    aggregate,
    add_optimiser_barrier,
    join_lookup_table,
)
from marketlens.sources.scratch import Scratch, write_temp_table

# The cell capacity that a set consumes, and the fraction of a cell above which a family is large.
_SET_WEIGHT = "ceil(size / 512)"
_LARGE_FAMILY_FRACTION = 1 / 8
_MIN_SHARE_FRACTION = 1 / 8


def with_similarity_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    cell_size: int = 2048,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``words`` consecutive words, ASCII-lowercased and compared by 64-bit hash; a
    shorter text is a single shingle. Adds ``n_shingles``, ``n_links`` and ``component_id``, the
    minimum id in the connected component. ``cell_size`` bounds task memory and does not affect the
    result. Counting links is quadratic in the size of a group of distinct near-duplicates. With
    ``count_links=False``, ``n_links`` is omitted and the same components take roughly linear time.

    Null, empty and blank texts have no links, and long texts are not truncated. Every row counts
    as a document, so duplicate rows link to each other. ``component_id`` is null if all ids in the
    component are null. Existing output columns are replaced, and empty input produces empty output.
    """
    rows = documents.wrap_rows(
        docs, _compute_text_components(docs, words, threshold, cell_size, count_links)
    )
    link_columns = {"n_links": "IF(size > 0, links, 0)"} if count_links else {}
    component_id = "IF(size > 0, component_id, doc_id)"
    return documents.unwrap_rows(
        rows, n_shingles="size", **link_columns, component_id=component_id
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, cell_size: int = 2048
) -> DataFrame:
    """Keep one row with the minimum id per component of :func:`with_similarity_components`."""
    has_words = f"{documents.TEXT_OR_EMPTY} RLIKE {documents.WORD_PATTERN}"
    keyed = docs.where(has_words).selectExpr(
        "struct(*) AS row",
        f"{documents.TEXT_DIGEST} AS digest",
        f"{documents.ID_SORT_KEY} AS place",
    )
    representatives = _compute_text_components(
        docs, words, threshold, cell_size, count_links=False
    ).where("is_leader")
    deduplicated = aggregate(keyed, ["digest"], row="min_by(row, place)").join(
        representatives, "digest", "semi"
    )
    return deduplicated.select("row.*").union(docs.where(f"NOT {has_words}"))


def _compute_text_components(
    docs: DataFrame, words: int, threshold: float, cell_size: int, count_links: bool
) -> DataFrame:
    """Return ``size``, ``links``, ``component_id`` and ``is_leader`` for each text ``digest``."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must lie above 0 and up to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        texts, sets = _build_shingle_sets(docs, words, exact_threshold, scratch)
        sets = sets.withColumn("pivot", lit(None).cast("long"))
        if not count_links:
            sets = _with_pivots(sets, exact_threshold, cell_size, scratch)
        partitioned = _assign_cells(sets, cell_size, scratch)
        tiles = _build_tiles(
            partitioned,
            scratch.save(_find_candidate_cells(partitioned, exact_threshold)),
            cell_size,
            scratch,
        )

        def find_links(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, exact_threshold)

        matches = scratch.save(
            tiles.groupBy("cell", "part").applyInArrow(
                find_links, "id long, root long, links long"
            )
        )
        edges = matches.select("id", "root").union(sets.select("id", "pivot").dropna())
        roots = find_connected_components(edges).withColumnRenamed("node", "id")
        members = scratch.save(
            texts.join(aggregate(matches, ["id"], links="sum(links)"), "id", "left")
            .join(roots, "id", "left")
            .withColumn("root", coalesce("root", "id"))
        )
        representatives = aggregate(
            members,
            ["root"],
            component_id="min(doc_id)",
            leader=f"min(struct({documents.ID_SORT_KEY}, digest)).digest",
        )
        components = join_lookup_table(members, representatives, ["root"]).selectExpr(
            "digest",
            "size",
            "coalesce(links, 0) + copies - 1 AS links",
            "component_id",
            "digest = leader AS is_leader",
        )
        return write_temp_table(components, "similar-groups")


def _build_shingle_sets(
    docs: DataFrame, words: int, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the keys and set sizes of all distinct texts, and the sets that could have a match."""

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        chunks = [texts[text_slice] for text_slice in arrays.iter_text_slices(texts)]
        sizes = [
            np.bincount(_hash_shingles(chunk, words)[0], minlength=len(chunk))
            for chunk in chunks
        ]
        return pa.array(np.concatenate(sizes))

    def build_sets(bundles: pa.Table, owners: pa.Table) -> pa.Table:
        return _build_ordered_sets(unbundle(bundles), owners, threshold)

    with Scratch(docs.sparkSession, "shingles") as shingle_scratch:
        texts = shingle_scratch.save(
            documents.deduplicate_texts(docs)
        ).withColumnRenamed("text_id", "id")
        keys = scratch.save(
            texts.withColumn("size", count_shingles("text")).drop("text")
        )
        shared_shingles = cogroup_repeated_records(
            texts.select("id", "text"),
            partial(_extract_shingle_records, words),
            {},
            keys.selectExpr("sum(size)").first()[0] or 0,
            keys.select("id", "size", "copies"),
            shingle_scratch,
        )
        schema = "id long, size long, copies long, shared array<long>, family long, centrality long"
        return keys, scratch.save(shared_shingles.applyInArrow(build_sets, schema))


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each text."""
    words = arrays.split_words(pc.ascii_lower(texts))
    counts = np.diff(words.bounds)
    padding = np.where(counts > 0, np.maximum(length - counts, 0), 0)
    hashes = np.insert(
        arrays.hash_words(words), np.repeat(words.bounds[1:], padding), 0
    )
    counts += padding
    rows, offsets = arrays.expand_counts(np.maximum(counts - length + 1, 0))
    shingles = arrays.gram_hashes(hashes, length)[
        (np.cumsum(counts) - counts)[rows] + offsets
    ]
    is_first = ~pd.Index(arrays.salt_by_owner(shingles, rows)).duplicated()
    return rows[is_first], shingles[is_first].view(np.int64)


def _extract_shingle_records(length: int, batch: pa.RecordBatch) -> Iterator[Records]:
    for text_slice in arrays.iter_text_slices(batch["text"]):
        rows, shingles = _hash_shingles(batch["text"][text_slice], length)
        yield {"key": shingles, "owner": batch["id"][text_slice].to_numpy()[rows]}


def _build_ordered_sets(
    records: Records, owners: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the sets with enough ``shared`` shingles, sorted rarest first, with their ``family``.

    The family is a blocking key: the minimum hash among shingles near the set's median frequency.
    This excludes both document-specific edits and boilerplate, so near-duplicates tend to share it.
    The set with the most such shingles and the fewest others has the highest ``centrality``.
    """
    rows = pc.index_in(records["owner"], owners["id"]).to_numpy()
    lengths = np.bincount(rows, minlength=len(owners))
    is_candidate = lengths >= np.maximum(
        min_overlap(owners["size"].to_numpy(), threshold), 1
    )
    record_mask = is_candidate[rows]
    rows = rows[record_mask]
    tokens = records["key"][record_mask]
    counts = records["count"][record_mask]
    order = np.lexsort((tokens, counts, rows))
    tokens = tokens[order]
    counts = counts[order].astype(np.int32)
    lengths = lengths[is_candidate]
    starts = np.cumsum(lengths) - lengths
    median = np.repeat(counts[starts + lengths // 2], lengths)
    near_median = (2 * counts >= median) & (counts <= 2 * median)
    family = np.minimum.reduceat(
        np.where(near_median, tokens, np.iinfo(np.int64).max), starts
    )
    sets = owners.drop_columns("bucket").filter(is_candidate)
    centrality = (
        2 * np.add.reduceat(near_median.astype(np.int64), starts)
        - sets["size"].to_numpy()
    )
    sets = sets.append_column("shared", arrays.to_list_array(starts, tokens))
    return sets.append_column("family", [family]).append_column(
        "centrality", [centrality]
    )


def _with_pivots(
    sets: DataFrame, threshold: Fraction, cell_size: int, scratch: Scratch
) -> DataFrame:
    """Populate ``pivot`` for sets that are similar to the most central set of a large family.

    A near-duplicate that lacks the family's shingle is keyed by another of the pivot's shingles,
    so it still finds the pivot. Unassigned sets are retried as long as each pass reduces the total
    weight of the large families by at least ``_MIN_SHARE_FRACTION``.
    """
    num, den = threshold.as_integer_ratio()
    overlap = "size(array_intersect(shared, centre.shared))"
    is_similar = f"{overlap} * {num + den}L >= (size + centre.size) * {num}"
    unassigned = sets.drop("pivot")
    assignments = []
    previous_weight = math.inf
    while True:
        families = aggregate(
            unassigned,
            ["family"],
            crowd=f"sum({_SET_WEIGHT})",
            id="max(struct(centrality, id)).id",
        )
        large_families = scratch.save(
            families.where(f"crowd > {math.ceil(cell_size * _LARGE_FAMILY_FRACTION)}")
        )
        total_weight = large_families.selectExpr("sum(crowd)").first()[0]
        if (
            not total_weight
            or total_weight > (1 - _MIN_SHARE_FRACTION) * previous_weight
        ):
            break
        pivots = scratch.save(
            join_lookup_table(
                unassigned, large_families.drop("family"), ["id"], "inner"
            )
        )
        pivot_by_family = aggregate(
            pivots.selectExpr("id", "crowd", "explode(shared) AS family"),
            ["family"],
            pivot="max(struct(crowd, id)).id",
        )
        pivot_sets = pivots.selectExpr("id AS pivot", "struct(size, shared) AS centre")
        candidates = join_lookup_table(
            join_lookup_table(unassigned, pivot_by_family, ["family"], "inner"),
            pivot_sets,
            ["pivot"],
            "inner",
        )
        matched = candidates.where(f"id = pivot OR {is_similar}")
        assignments.append(scratch.save(matched.select("id", "pivot")))
        unassigned = unassigned.join(assignments[-1], "id", "anti")
        previous_weight = total_weight
    if not assignments:
        return sets
    return sets.drop("pivot").join(reduce(DataFrame.union, assignments), "id", "left")


def _assign_cells(sets: DataFrame, cell_size: int, scratch: Scratch) -> DataFrame:
    """Add ``cell`` and ``team``: a negative id for the set's core if it has one, else its cell."""
    keyed = sets.selectExpr("*", "coalesce(pivot, family) AS kin")
    cell = "shiftrightunsigned(xxhash64(kin, part, pivot IS NULL), 1)"
    return _with_subpartitions(keyed, "kin", cell_size, scratch).selectExpr(
        *("id", "size", "copies", "shared", "family"),
        f"{cell} AS cell",
        f"coalesce(-1 - pivot, {cell}) AS team",
    )


def _with_subpartitions(
    sets: DataFrame, key: str, cell_size: int, scratch: Scratch
) -> DataFrame:
    """Add a ``part`` salt that splits each skewed ``key`` into groups of about one cell."""
    num_parts = f"ceil(sum({_SET_WEIGHT}) / {cell_size})"
    skewed_keys = scratch.save(
        aggregate(sets, [key], parts=num_parts).where("parts > 1")
    )
    salt = expr("pmod(xxhash64(id), coalesce(parts, 1))")
    return (
        join_lookup_table(sets, skewed_keys, [key])
        .withColumn("part", salt)
        .drop("parts")
    )


def _find_candidate_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the cells it must probe, using prefix and positional filtering.

    A cell qualifies if it has a lower ``team`` and the first entry of one of its index blocks could
    meet the threshold. Tokens are joined to teams before cells to avoid self-joining a large core.
    """
    num, den = threshold.as_integer_ratio()
    prefix = f"slice(shared, 1, int(size(shared) - (size * {num} + {den - 1}) DIV {den} + 1))"
    entries = sets.selectExpr(
        "* EXCEPT (shared)",
        "size(shared) AS length",
        f"posexplode({prefix}) AS (place, token)",
    ).selectExpr("id", "team", "cell", "size", "token", "length - place AS remaining")
    index_keys = ["token", "team", "cell"]
    block_heads = aggregate(entries, [*index_keys, "size"], remaining="max(remaining)")
    index = add_optimiser_barrier(
        aggregate(
            block_heads, index_keys, blocks="collect_list(struct(size, remaining))"
        )
    )
    token_teams = index.select("token", "team").distinct()
    probes = entries.drop("cell").withColumnRenamed("team", "home")
    positional_filter = f"least(remaining, block.remaining) * {num + den}L >= (size + block.size) * {num}"
    cross_team_probes = join_lookup_table(
        probes, token_teams, ["token"], "inner"
    ).where("team < home")
    return (
        join_lookup_table(cross_team_probes, index, ["token", "team"], "inner")
        .where(f"exists(blocks, block -> {positional_filter})")
        .select("id", "size", "cell")
        .distinct()
    )


def _build_tiles(
    sets: DataFrame, candidates: DataFrame, cell_size: int, scratch: Scratch
) -> DataFrame:
    """Build one tile per cell and ``part``: that part's probe sets plus the cell's own sets."""
    candidates = _with_subpartitions(candidates, "cell", cell_size, scratch)
    probe_sets = join_lookup_table(
        candidates.drop("size"), sets.drop("cell"), ["id"], "inner"
    )
    last_parts = scratch.save(aggregate(candidates, ["cell"], last_part="max(part)"))
    required_sets = join_lookup_table(sets, last_parts, ["cell"]).where(
        "team >= 0 OR last_part IS NOT NULL"
    )
    indexed_sets = required_sets.selectExpr(
        *sets.columns, "explode(sequence(0, coalesce(last_part, 0))) AS part"
    )
    return indexed_sets.withColumn("is_visitor", lit(False)).unionByName(
        probe_sets.withColumn("is_visitor", lit(True))
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's linked document count and minimum reachable id within the tile."""
    tile = tile.sort_by(
        [(name, "ascending") for name in ("is_visitor", "family", "size")]
    )
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = list(map(TokenSet, tile["size"].to_pylist(), tile["shared"].to_numpy()))
    num_indexed = len(sets) - int(tile["is_visitor"].to_numpy().sum())
    # Pairs within a cell are counted only in part 0, and are skipped if the cell belongs to a core.
    first_probe = (
        1 if tile["part"][0].as_py() == 0 <= tile["team"][0].as_py() else num_indexed
    )

    links = np.zeros(len(sets), np.int64)
    roots = ids.copy()
    for probe, matches in find_similar_sets(sets, num_indexed, first_probe, threshold):
        links[probe] += copies[matches].sum()
        links[matches] += copies[probe]
        merged_roots = np.unique(roots[np.append(matches, probe)])
        roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"id": ids, "root": roots, "links": links}).filter(links > 0)
