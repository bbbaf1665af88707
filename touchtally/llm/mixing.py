"""Mix potentially overlapping sources according to target weights.

Documents that belong to the same sources are interchangeable, so they are aggregated by membership *pattern*.
A minimum-cost flow routes each pattern's words to the quotas of its sources, at a cost that is quadratic in the
number of times the pattern is repeated. Seeded sampling then selects whole documents to match that flow.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from touchtally.llm.components import connected_components
from touchtally.scale.shipping import ship_package
from touchtally.scale.skew import HeavyKeys, salted_join
from touchtally.storage.workspace import materialize, temporary_copies

# The convex cost is piecewise linear, with this many arcs per pass over a pattern.
ARCS_PER_PASS = 16
MIN_DOCUMENTS_PER_BIN = 256
# Documents above this fraction of a bin's words are sampled first, so that shorter ones can offset the error.
LONG_DOC_BIN_FRACTION = 1 / 8
DRAW_BITS, LOTS = 62, 1 << 20

_CUTOFF_SCHEMA = "pattern array<string>, passes int, bins bigint, long_size double, last_bin bigint, left bigint"
_DECISIONS_SCHEMA = "decisions array<struct<draw: bigint, taken: boolean>>"
_DECISIONS_TYPE = pa.list_(pa.struct({"draw": pa.int64(), "taken": pa.bool_()}))


def solve_min_cost_flow(
    sizes: list[int],
    patterns: list[list[str | None]],
    quotas: dict[str | None, int],
    max_repeats: int,
) -> dict[str | None, Counter]:
    """Solve the min-cost max-flow problem and return each source's word counts by pattern index.

    Only the arcs into the patterns have a cost. The successive shortest path algorithm therefore uses those arcs
    in cost order, each for as long as an augmenting path leads from it to an unmet quota.
    """
    flow, unmet = defaultdict(Counter), dict(quotas)

    def find_augmenting_path(pattern: int) -> list[tuple[int, str | None]] | None:
        """Return (pattern, source) hops, or None. Each later hop reroutes words from the previous hop's source."""
        paths = [[(pattern, source)] for source in patterns[pattern]]
        visited = set(patterns[pattern])
        for path in paths:
            if unmet[source := path[-1][1]]:
                return path
            for other in +flow[source]:
                paths += [
                    [*path, (other, neighbour)]
                    for neighbour in patterns[other]
                    if neighbour not in visited
                ]
                visited.update(patterns[other])
        return None

    blocked = set()
    for arc in range(max_repeats * ARCS_PER_PASS):
        for pattern, size in enumerate(sizes):
            residual = size * (arc + 1) // ARCS_PER_PASS - size * arc // ARCS_PER_PASS
            while (
                residual
                and pattern not in blocked
                and (path := find_augmenting_path(pattern))
            ):
                reverse_arcs = [
                    (other, source)
                    for (_, source), (other, _) in zip(path, path[1:], strict=False)
                ]
                words = min(
                    residual,
                    unmet[path[-1][1]],
                    *(flow[source][other] for other, source in reverse_arcs),
                )
                for other, source in path:
                    flow[source][other] += words
                for other, source in reverse_arcs:
                    flow[source][other] -= words
                unmet[path[-1][1]] -= words
                residual -= words
            if residual:
                blocked.add(pattern)
    return flow


def _solve_component_flow(arcs: pa.Table, max_repeats: int) -> pa.Table:
    rows = sorted(arcs.to_pylist(), key=lambda row: repr(row["pattern"]))
    sizes = {tuple(row["pattern"]): row["size"] for row in rows}
    patterns = [list(pattern) for pattern in sizes]
    quotas = {row["source"]: round(row["target"]) for row in rows}
    flow = solve_min_cost_flow(list(sizes.values()), patterns, quotas, max_repeats)
    routes = [
        {"pattern": patterns[pattern_idx], "source": source, "words": words}
        for source, words_by_pattern in flow.items()
        for pattern_idx, words in (+words_by_pattern).items()
    ]
    fields = [
        arcs.schema.field("pattern"),
        arcs.schema.field("source"),
        ("words", pa.int64()),
    ]
    return pa.Table.from_pylist(routes, pa.schema(fields))


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source`` using null-safe equality."""
    renamed = right.withColumnRenamed("source", "other_source")
    return left.join(renamed, col("source").eqNullSafe(col("other_source")), how).drop(
        "other_source"
    )


def _allocate_targets(sources: DataFrame, total: float, max_repeats: int) -> DataFrame:
    """Allocate ``total`` by weight, redistributing the excess until no source exceeds its limit."""
    limit = col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= limit
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, limit)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (new_scale := (total - (capped_size or 0)) / uncapped_weight) <= scale
        ):
            return sources.withColumn(
                "target", least(limit.cast("double"), col("weight") * scale)
            )
        scale = new_scale


def _compute_routes(
    patterns: DataFrame, targets: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve the flow separately for each connected component of sources linked by shared documents."""
    arcs = patterns.select("pattern", "size", explode("pattern").alias("source"))
    arcs = arcs.withColumn("node", xxhash64("source"))
    edges = arcs.filter(F.size("pattern") > 1).select(
        "node", xxhash64(col("pattern")[0]).alias("other")
    )
    with_components = arcs.join(connected_components(edges), "node", "left")
    schema = "pattern array<string>, source string, words bigint"
    return (
        _join_on_source(
            with_components.withColumn("component", coalesce("component", "node")),
            targets,
        )
        .groupBy("component")
        .applyInArrow(lambda arcs: _solve_component_flow(arcs, max_repeats), schema)
    )


def _bin_index() -> Column:
    """Map a document's ``draw`` to the index of one of its pattern's ``bins``."""
    return floor(col("draw") / float(1 << DRAW_BITS) * col("bins"))


def _sample_documents(
    units: pa.Table, budget: int, available: int
) -> tuple[list[dict], int]:
    """Sample documents sequentially, longest first, and return the decisions and the remaining word budget.

    Each is selected with the probability that meets the budget in expectation. If selecting it would overshoot or
    skipping it would leave too few words available, the choice with the smaller error is made instead.
    """
    decisions = []
    for size, draw in sorted(
        zip(units["size"].to_pylist(), units["draw"].to_pylist(), strict=True),
        reverse=True,
    ):
        overshoot = max(size - budget, 0)
        shortfall = max(budget - (available - size), 0)
        selected = (
            overshoot < shortfall
            if overshoot or shortfall
            else draw % LOTS * available < budget * LOTS
        )
        decisions.append({"draw": draw, "taken": selected})
        budget = budget - size * selected
        available = available - size
    return decisions, budget


def _find_pattern_cutoff(units: pa.Table) -> pa.Table:
    """Sample a pattern's long documents, then find the bin in which the others exhaust the remaining budget."""
    is_long = units["draw"].is_valid()
    decisions, budget = _sample_documents(
        units.filter(is_long), units["rest"][0].as_py(), pc.sum(units["size"]).as_py()
    )
    last_bin = units["bins"][0].as_py()
    for row in (
        units.filter(pc.invert(is_long))
        .sort_by("bin")
        .select(["bin", "size"])
        .to_pylist()
    ):
        if row["size"] > budget:
            last_bin = row["bin"]
            break
        budget -= row["size"]
    pattern_columns = {
        name: units[name][:1] for name in ("pattern", "passes", "bins", "long_size")
    }
    return pa.table(
        pattern_columns
        | {
            "last_bin": [last_bin],
            "left": [budget],
            "decisions": pa.array([decisions], _DECISIONS_TYPE),
        }
    )


def _sample_last_bin(units: pa.Table) -> pa.Table:
    decisions, _ = _sample_documents(
        units, units["left"][0].as_py(), pc.sum(units["size"]).as_py()
    )
    return pa.table(
        {
            "pattern": units["pattern"][:1],
            "decisions": pa.array([decisions], _DECISIONS_TYPE),
        }
    )


def _cuts(
    entries: DataFrame, patterns: DataFrame, routes: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """Compute each pattern's full ``passes``, its cutoff bin (``last_bin``) and that bin's word budget (``left``).

    Using about sqrt(documents) bins keeps both the bin count and the documents per bin small enough for one task.
    """
    pattern_words = routes.groupBy("pattern").agg(F.sum("words").alias("words"))
    num_bins = greatest(
        floor(least(sqrt("documents"), col("documents") / MIN_DOCUMENTS_PER_BIN)),
        lit(1),
    )
    allocations = materialize(
        patterns.join(pattern_words, "pattern").select(
            "pattern",
            expr("words div size").cast("int").alias("passes"),
            (col("words") % col("size")).alias("rest"),
            num_bins.alias("bins"),
            (col("size") / num_bins * LONG_DOC_BIN_FRACTION).alias("long_size"),
        )
    )
    long_doc_draw = when(col("size") > col("long_size"), col("draw"))
    return (
        salted_join(entries, allocations, ["pattern"], "inner", heavy_keys)
        .groupBy(
            *allocations.columns, _bin_index().alias("bin"), long_doc_draw.alias("draw")
        )
        .agg(F.sum("size").alias("size"))
        .groupBy("pattern")
        .applyInArrow(_find_pattern_cutoff, f"{_CUTOFF_SCHEMA}, {_DECISIONS_SCHEMA}")
    )


def _per_document_decisions(
    entries: DataFrame, cutoffs: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """Return whether each long document and each document in a cutoff bin gets an extra copy (``taken``)."""
    in_last_bin = (_bin_index() == col("last_bin")) & (col("size") <= col("long_size"))
    last_bins = salted_join(
        entries, cutoffs.drop("decisions"), ["pattern"], "inner", heavy_keys
    ).filter(in_last_bin)
    sampled = last_bins.groupBy("pattern").applyInArrow(
        _sample_last_bin, f"pattern array<string>, {_DECISIONS_SCHEMA}"
    )
    return sampled.union(cutoffs.select("pattern", "decisions")).select(
        "pattern", inline("decisions")
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``targets`` lists each ``source`` with its ``source_size``, ``weight`` and ``target``. ``routes`` lists the
    ``words`` allocated to each ``source`` from each ``pattern``. Allocations fall short of the targets only when
    overlapping sources compete for too few words.
    """

    targets: DataFrame
    routes: DataFrame
    _entry: Column
    _heavy: HeavyKeys
    _cuts: DataFrame
    _decisions: DataFrame

    def _counted(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct with its number of ``copies``."""
        keyed_docs = docs.select(
            struct("*").alias("document"), inline(array(self._entry))
        )
        with_cutoffs = salted_join(
            keyed_docs, self._cuts, ["pattern"], heavy=self._heavy, spread_by=["draw"]
        )
        extra_copy = coalesce("taken", _bin_index() < col("last_bin")).cast("int")
        with_decisions = with_cutoffs.join(self._decisions, ["pattern", "draw"], "left")
        return with_decisions.select(
            "document", zeroifnull(col("passes") + extra_copy).alias("copies")
        )

    def with_copies(self, docs: DataFrame, name: str = "copies") -> DataFrame:
        """Set column ``name`` to each document's copy count. ``docs`` must be the documents the plan was built for."""
        return self._counted(docs).select(
            inline(array(col("document").withField(name, col("copies"))))
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row by its copy count and preserving all columns."""
        explode_copies = explode(array_repeat(lit(True), col("copies")))
        return (
            self._counted(docs).select("document", explode_copies).select("document.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    sources: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
) -> MixPlan:
    """Plan a mix of ``share`` times the total corpus size, allocated by ``weights`` (``source``, ``weight``).

    ``size`` is a document's word or token count, and ``sources`` is the array of its sources. No document is sampled
    more than ``max_repeats`` times, so each target is capped at that multiple of its source's size and the excess is
    redistributed. Documents are never split, and copy counts within a pattern differ by at most one. A pattern's
    sampled size is within half a document of its flow. Sampling depends on the seed and ids, never on partitioning.

    Null is treated as a regular source and is assigned to documents with no source. Multiple weights for a source
    are summed; a source without a positive weight gets no allocation. A null or negative size counts as 0. Rows with
    the same pattern and id, including a null id, all count and are sampled together. Other columns are ignored.
    Empty input gives an empty mix.
    """
    ship_package(docs.sparkSession)
    source_names = array_sort(array_distinct(sources.cast("array<string>")))
    pattern = when(F.size(source_names) > 0, source_names).otherwise(
        array(lit(None).cast("string"))
    )
    draw = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), id_column), 64 - DRAW_BITS
    )
    entry = struct(pattern.alias("pattern"), draw.alias("draw"))
    with temporary_copies() as persist:
        doc_sizes = docs.select(
            entry.alias("entry"), greatest(size.cast("bigint"), lit(0)).alias("size")
        )
        entries = materialize(
            doc_sizes.groupBy("entry.pattern", "entry.draw").agg(
                F.sum("size").alias("size")
            )
        )
        aggregates = F.sum("size").alias("size"), count("*").alias("documents")
        patterns = materialize(entries.groupBy("pattern").agg(*aggregates))
        memberships = patterns.select(
            explode("pattern").alias("source"), "size", lit(0.0).alias("weight")
        )
        source_stats = materialize(
            memberships.unionByName(
                weights.select("source", "weight"), allowMissingColumns=True
            )
            .groupBy("source")
            .agg(
                F.sum("size").alias("source_size"),
                greatest(F.sum("weight"), lit(0.0)).alias("weight"),
            )
            .filter(col("source_size").isNotNull())
        )
        targets = persist(
            _allocate_targets(
                source_stats,
                share * (patterns.agg(F.sum("size")).first()[0] or 0),
                max_repeats,
            )
        )
        routes = persist(_compute_routes(patterns, targets, max_repeats))
        heavy_keys = HeavyKeys.among(
            patterns.withColumnRenamed("documents", "count"), ["pattern"]
        )
        cutoffs = persist(_cuts(entries, patterns, routes, heavy_keys))
        return MixPlan(
            targets,
            routes,
            entry,
            heavy_keys,
            cutoffs.drop("decisions"),
            persist(_per_document_decisions(entries, cutoffs, heavy_keys)),
        )
