"""The main text of web pages, by removing what the pages of a host have in common.

Each page becomes a token stream: for every block, a token for its element and then its words. The
streams of a host are concatenated, and their suffix array shows the *phrases* (substrings of a set
number of tokens) that many distinct pages share. Blocks that those cover are boilerplate.

A large host is split into parts, each with a suffix array of its own. A phrase that has some share
of a host's pages has that share in at least one part. So the parts nominate phrases, the nominees
are counted over the whole host, and the result is the same however the host was split.

The template of one section or language may be on any small share of a host. So on pages that
declare no article, all *runs* (longer substrings) are counted too, against a fixed number of pages.

Repetition cannot reveal an advert or a comment that only one page has, so blocks that the markup
declares as such are removed too.

Parsing is the costly step, so each page is parsed once and all passes read the stored streams.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.llm import arrays, corpus, html_blocks, suffixes
from decoylens.llm.corpus import materialize_step
from decoylens.operators.skew import lookup_join
from decoylens.workspace import release

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)

_CHUNK_BYTES = 2 << 20

# What a page takes besides its HTML, so that a flood of empty pages is split too.
_ROW_BYTES = 100

# With fewer pages than this, a part would nominate phrases that only one page has.
_MIN_PARTITION_PAGES = 32

# Parts are gathered in this many turns, so that disk never holds a second copy of all streams.
_TURNS = 2

# A block's place, as the first character of its line in a stream.
_RULED_OUT, _UNMARKED, _DECLARED = "-", "?", "+"

_PARSED_SCHEMA = (
    "page_id long, url string, host long, bytes long, stream string, unmarked boolean"
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """When repeated text is boilerplate.

    A phrase of ``phrase_tokens`` tokens must be on ``min_pages`` pages of a host and on ``share``
    of them. Inside ``<article>`` or ``<main>`` it must be on ``article_share`` of them. A block
    goes if such phrases cover over ``covered`` of its words. Hosts are split into parts of about
    ``part_bytes`` of HTML, which never alters the result.

    Where no article is declared, a run of ``run_tokens`` tokens covers words too if it is on
    ``run_pages`` different pages, however large the host. Only pages with as long a stretch of
    their own count; the others are copies. Runs must cover a shorter block whole, so that a title
    stays which merely begins like many others.
    """

    phrase_tokens: int = 6
    min_pages: int = 3
    share: float = 0.3
    article_share: float = 0.8
    covered: float = 0.6
    part_bytes: int = 2 << 20
    run_tokens: int = 12
    run_pages: int = 10


def extract_main_text(
    pages: DataFrame, repetition: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """The article of each page, as its blocks in page order, joined by line breaks.

    Character references are decoded, and white space inside a block becomes one space. Returns one
    row per input row: ``page_id``, ``url``, ``text``, ``n_repeated_blocks`` (removed as repeated)
    and ``n_marked_blocks`` (removed only for their markup).

    Null or empty HTML gives an empty text; long and broken pages are read whole. A page whose URL
    names no host is judged by its markup alone. Repeated rows count as pages for phrases, and once
    for runs. If repetition would leave nothing of a page, it is a copy and not a template, so it
    keeps what phrases alone leave, or else what its markup allows. Null and shared ids pass
    through. Other columns are ignored; no rows give no rows.
    """
    name = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.xxhash64(F.coalesce(name, html)).alias("host"),
        html.alias("html"),
    )
    page = F.xxhash64("page_id", "url", "host", "stream")
    streams = materialize_step(
        pages.mapInArrow(_parse_page_batches, _PARSED_SCHEMA).withColumn("page", page),
        "streams",
    )
    hosts = materialize_step(
        _compute_host_sizes(streams, repetition.part_bytes), "hosts"
    )
    split_hosts = materialize_step(
        hosts.filter(F.col("parts") > 1).select("host", "parts"), "split"
    )
    boilerplate = _find_boilerplate_phrases(streams, hosts, split_hosts, repetition)

    unmarked = streams.filter("unmarked")
    # The pages of a template have equal lists, so the size of their files would invite a broadcast.
    templates = _find_boilerplate_runs(
        unmarked.select("host", "page", "stream"), repetition
    ).hint("merge")
    with_runs = unmarked.join(templates, "page", "left").unionByName(
        streams.filter(~F.col("unmarked")), allowMissingColumns=True
    )
    schema = "page_id long, url string, text string, n_repeated_blocks long, n_marked_blocks long"
    return (
        _join_host_phrases(with_runs, boilerplate, split_hosts, "left")
        .select("page_id", "url", "host", "stream", "phrases", "runs")
        .mapInArrow(partial(_strip_boilerplate, repetition), schema)
    )


def _with_partition_counts(rows: DataFrame, split_hosts: DataFrame) -> DataFrame:
    return lookup_join(rows, split_hosts, ["host"], "left").fillna({"parts": 1})


def _with_partition_key(pages: DataFrame, split_hosts: DataFrame) -> DataFrame:
    """Add the ``lane``, which names one of the ``parts`` of a page's host."""
    lane = F.xxhash64("host", F.pmod("page", "parts"))
    return _with_partition_counts(pages, split_hosts).withColumn("lane", lane)


def _join_host_phrases(
    pages: DataFrame, phrases: DataFrame, split_hosts: DataFrame, how: str
) -> DataFrame:
    """Join pages to the list of their host's ``phrases``: by broadcast, or else part by part."""
    lists = phrases.groupBy("host").agg(F.collect_set("phrase").alias("phrases"))
    if phrases.count() <= corpus.BROADCAST_ROWS:
        return pages.join(F.broadcast(lists), "host", how)
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    lists = _with_partition_counts(lists, split_hosts).withColumn("part", every_part)
    lists = lists.select(F.xxhash64("host", "part").alias("lane"), "phrases")
    return _with_partition_key(pages, split_hosts).join(lists, "lane", how)


def _find_boilerplate_phrases(
    streams: DataFrame,
    hosts: DataFrame,
    split_hosts: DataFrame,
    rule: BoilerplateConfig,
) -> DataFrame:
    """Each ``host`` with each ``phrase`` that enough of its pages have."""
    in_lanes = _with_partition_key(streams, split_hosts).select(
        "lane", "host", "parts", "stream"
    )

    def nominated(turn: int) -> DataFrame:
        dealt = in_lanes.filter(F.pmod("lane", _TURNS) == turn).repartition("lane")
        nominees = dealt.sortWithinPartitions("lane").mapInArrow(
            partial(_find_candidate_phrases, rule), "host long, phrase long"
        )
        return materialize_step(nominees.distinct(), "nominees")

    nominees = [nominated(turn) for turn in range(_TURNS)]
    share = F.when(F.col("declared"), rule.article_share).otherwise(rule.share)
    boilerplate = (
        _join_host_phrases(
            streams, reduce(DataFrame.union, nominees), split_hosts, "inner"
        )
        .select("host", "stream", "phrases")
        .mapInArrow(
            partial(_match_candidate_phrases, rule),
            "host long, phrase long, declared boolean",
        )
        .groupBy("host", "phrase", "declared")
        .count()
        .join(hosts, "host")
        .filter(F.col("count") >= rule.min_pages)
        .filter(F.col("count") / F.col("pages") >= share)
    )
    boilerplate = materialize_step(boilerplate.select("host", "phrase"), "boilerplate")
    release(*nominees)
    return boilerplate


def _find_boilerplate_runs(pages: DataFrame, rule: BoilerplateConfig) -> DataFrame:
    """Each ``page`` with those of its ``runs`` that are boilerplate."""

    def frequent(places: DataFrame) -> DataFrame:
        counts = places.groupBy("run").agg(F.count_distinct("text").alias("texts"))
        return materialize_step(
            counts.filter(F.col("texts") >= rule.run_pages).select("run"), "frequent"
        )

    schema = "page long, text long, tokens long, start long, run long"
    places = materialize_step(
        pages.mapInArrow(partial(_extract_runs, rule), schema), "runs"
    )
    common = frequent(places)
    shared = materialize_step(lookup_join(places, common, ["run"]).distinct(), "shared")
    release(places, common)

    size = rule.run_tokens
    before = F.array_prepend("starts", -size)
    after = F.array_append("starts", F.col("tokens"))
    own_stretches = F.zip_with(
        before, after, lambda earlier, later: later - earlier - size
    )
    in_templates = frequent(
        shared.groupBy("text", "tokens")
        .agg(F.collect_set("start").alias("starts"), F.collect_set("run").alias("runs"))
        .withColumn("starts", F.sort_array("starts"))
        .filter(F.array_max(own_stretches) >= size)
        .select("text", F.explode("runs").alias("run"))
    )
    by_page = lookup_join(shared, in_templates, ["run"]).groupBy("page")
    templates = materialize_step(
        by_page.agg(F.collect_set("run").alias("runs")), "templates"
    )
    release(shared, in_templates)
    return templates


def _compute_host_sizes(pages: DataFrame, part_bytes: int) -> DataFrame:
    by_bytes = F.ceil(F.sum(F.col("bytes") + _ROW_BYTES) / part_bytes)
    parts = F.greatest(
        F.least(by_bytes, F.floor(F.count("*") / _MIN_PARTITION_PAGES)), F.lit(1)
    )
    return pages.groupBy("host").agg(F.count("*").alias("pages"), parts.alias("parts"))


def _parse_page_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, "html", _CHUNK_BYTES):
        streams, unmarked = zip(*map(_page_to_stream, batch["html"].to_pylist()))
        yield (
            batch.drop_columns("html")
            .append_column("bytes", pc.binary_length(batch["html"]).cast(pa.int64()))
            .append_column("stream", pa.array(streams, pa.string()))
            .append_column("unmarked", pa.array(unmarked, pa.bool_()))
        )


def _page_to_stream(page: str) -> tuple[str, bool]:
    """One line per block: its place and element as one token, then its words.

    Also returns whether the page declares no main text.
    """
    blocks = html_blocks.parse_blocks(page)
    best = max([html_blocks.PLAIN, *(block.zone for block in blocks)])
    place = _UNMARKED if best == html_blocks.PLAIN else _DECLARED
    lines = [
        f"{place if zone == best else _RULED_OUT}<{tag}> {text}\n"
        for zone, tag, text in blocks
    ]
    return "".join(lines), place == _UNMARKED


class _TokenBatch:
    """The concatenated streams of a batch of pages."""

    def __init__(self, batch: pa.RecordBatch, size: int) -> None:
        data, offsets = arrays.flatten_texts(batch["stream"])
        self.size = size
        self.hashes, starts = arrays.hash_words(data, offsets)
        self.page = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
        )
        # Every stream ends with a line break, so this holds for the very first token too.
        self.block_starts = np.flatnonzero(data[starts - 1] == ord("\n"))
        self.block_sizes = np.diff(self.block_starts, append=len(starts))
        self.block_places = data[starts[self.block_starts]]
        declared = np.repeat(self.block_places == ord(_DECLARED), self.block_sizes)
        self._declared_before = arrays.lengths_to_offsets(declared)
        # The same word is another token on another host, or inside an article.
        self.hashes ^= batch["host"].to_numpy().view(np.uint64)[self.page]
        self.hashes += declared
        self.phrases = arrays.hash_ngrams(self.hashes, size).view(np.int64)

    def within_page(self, starts: np.ndarray) -> np.ndarray:
        """Whether a whole phrase fits between each position and the end of its page."""
        return (
            np.append(self.page, [-1] * self.size)[starts + self.size - 1]
            == self.page[starts]
        )

    def declared(self, starts: np.ndarray) -> np.ndarray:
        """Whether each of these phrases reaches into declared main text."""
        return self._declared_before[starts + self.size] > self._declared_before[starts]

    def find(self, phrases: pa.Array) -> np.ndarray:
        """Where any of the phrases starts."""
        wanted = phrases.flatten().unique()
        found = pc.is_in(self.phrases, wanted).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(found)
        return starts[self.within_page(starts)]

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Whether each token is in one of these phrases."""
        covered = np.zeros(len(self.hashes), bool)
        covered[starts[:, None] + np.arange(self.size)] = True
        return covered

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The positions of all unmarked tokens, where among those a run starts, and its hash."""
        unmarked = np.flatnonzero(
            np.repeat(self.block_places == ord(_UNMARKED), self.block_sizes)
        )
        runs = arrays.hash_ngrams(self.hashes[unmarked], size).view(np.int64)
        page = self.page[unmarked]
        starts = np.flatnonzero(page[: len(runs)] == page[size - 1 :])
        return unmarked, starts, runs[starts]

    def covered_by_runs(self, wanted: pa.Array, size: int) -> np.ndarray:
        """Whether each token is in one of the runs, and not in a short block that they cut."""
        unmarked, starts, runs = self.runs(size)
        found = pc.is_in(runs, wanted.flatten().unique()).to_numpy(zero_copy_only=False)
        covered = np.zeros(len(self.hashes), bool)
        covered[unmarked[starts[found][:, None] + np.arange(size)]] = True
        covered[self.block_starts] = True
        whole = np.logical_and.reduceat(covered, self.block_starts)
        return covered & np.repeat(whole | (self.block_sizes > size), self.block_sizes)


def _extract_runs(
    rule: BoilerplateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row per run, with a hash of its page's unmarked ``text`` and the ``tokens`` of that."""
    for batch in arrays.chunks(batches, "stream", _CHUNK_BYTES):
        tokens = _TokenBatch(batch, rule.phrase_tokens)
        unmarked, starts, runs = tokens.runs(rule.run_tokens)
        sizes = np.bincount(tokens.page[unmarked], minlength=len(batch))
        page = tokens.page[unmarked[starts]]
        starts = starts - arrays.lengths_to_offsets(sizes)[page]
        texts = np.zeros(len(batch), np.uint64)
        np.add.at(texts, page, arrays.mix64((runs + starts).view(np.uint64)))
        yield pa.record_batch(
            {
                "page": batch["page"].take(page),
                "text": texts.view(np.int64)[page],
                "tokens": sizes[page],
                "start": starts,
                "run": runs,
            }
        )


def _find_candidate_phrases(
    rule: BoilerplateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.align_batches_by_key(
        arrays.chunks(batches, "stream", _CHUNK_BYTES), "lane"
    ):
        for first, stop in pairwise(
            [*arrays.run_starts(batch["lane"].to_numpy()), len(batch)]
        ):
            part = batch[first:stop]
            min_pages = rule.min_pages if part["parts"][0].as_py() == 1 else 1
            if len(part) >= min_pages:
                phrases = _find_frequent_phrases(part, rule, min_pages)
                hosts = np.full_like(phrases, part["host"][0].as_py())
                yield pa.record_batch({"host": hosts, "phrase": phrases})


def _find_frequent_phrases(
    part: pa.RecordBatch, rule: BoilerplateConfig, min_pages: int
) -> np.ndarray:
    """Count the distinct pages in each interval of the suffix array that shares a phrase.

    Suffixes are not sorted if even the last bits of their phrase's hash occur too seldom.
    """
    tokens = _TokenBatch(part, rule.phrase_tokens)
    cells = tokens.phrases & (1 << len(tokens.phrases).bit_length()) - 1
    fewest = max(min_pages, int(min(rule.share, rule.article_share) * len(part)))
    hopeful = np.flatnonzero((np.bincount(cells) >= fewest)[cells])
    reached = np.flatnonzero(tokens.covered(hopeful))
    order, ranks = suffixes.doubling_sort(tokens.hashes[reached], rule.phrase_tokens)
    order = reached[order]
    whole = np.isin(order, hopeful) & tokens.within_page(order)
    order = order[whole]
    opens = arrays.change_mask(ranks[whole])
    new_page = opens | arrays.change_mask(tokens.page[order])
    pages = np.add.reduceat(new_page, np.flatnonzero(opens), dtype=np.int64)
    starts = order[opens]
    share = np.where(tokens.declared(starts), rule.article_share, rule.share)
    return tokens.phrases[starts[(pages >= min_pages) & (pages / len(part) >= share)]]


def _match_candidate_phrases(
    rule: BoilerplateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row for each page and nominated phrase in it."""
    for batch in arrays.chunks(batches, "stream", _CHUNK_BYTES):
        tokens = _TokenBatch(batch, rule.phrase_tokens)
        starts = tokens.find(batch["phrases"])
        starts = starts[np.argsort(tokens.phrases[starts], kind="stable")]
        is_new = arrays.change_mask(tokens.phrases[starts]) | arrays.change_mask(
            tokens.page[starts]
        )
        starts = starts[is_new]
        yield pa.record_batch(
            {
                "host": batch["host"].take(tokens.page[starts]),
                "phrase": tokens.phrases[starts],
                "declared": tokens.declared(starts),
            }
        )


def _flag_repeated_blocks(
    tokens: _TokenBatch, covered: np.ndarray, rule: BoilerplateConfig
) -> np.ndarray:
    covered_tokens = np.add.reduceat(covered, tokens.block_starts, dtype=np.int64)
    return covered_tokens - covered[tokens.block_starts] > rule.covered * (
        tokens.block_sizes - 1
    )


def _flag_boilerplate_blocks(
    batch: pa.RecordBatch, rule: BoilerplateConfig
) -> np.ndarray:
    """Whether each block is covered by the ``phrases`` or ``runs`` that its page comes with."""
    tokens = _TokenBatch(batch, rule.phrase_tokens)
    covered = tokens.covered(tokens.find(batch["phrases"]))
    by_phrases = _flag_repeated_blocks(tokens, covered, rule)
    covered |= tokens.covered_by_runs(batch["runs"], rule.run_tokens)
    by_either = _flag_repeated_blocks(tokens, covered, rule)

    page = tokens.page[tokens.block_starts]
    allowed = tokens.block_places != ord(_RULED_OUT)
    has_own = np.bincount(page[allowed & ~by_either], minlength=len(batch)) > 0
    return np.where(has_own[page], by_either, by_phrases)


def _strip_boilerplate(
    rule: BoilerplateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches, "stream", _CHUNK_BYTES):
        blocks = [
            each.split(b"\n")[:-1]
            for each in batch["stream"].cast(pa.binary()).to_pylist()
        ]
        page = np.repeat(np.arange(len(batch)), [*map(len, blocks)])
        allowed = np.array([line[0] for lines in blocks for line in lines]) != ord(
            _RULED_OUT
        )
        listed = pc.or_(batch["phrases"].is_valid(), batch["runs"].is_valid())
        repeated = np.zeros(len(page), bool)
        repeated[np.asarray(listed)[page]] = _flag_boilerplate_blocks(
            batch.filter(listed), rule
        )

        is_copy = np.bincount(page[allowed & ~repeated], minlength=len(batch)) == 0
        kept = allowed & (~repeated | is_copy[page])
        verdicts = np.split(kept, np.searchsorted(page, np.arange(1, len(batch))))
        texts = [
            b"\n".join(
                [line.partition(b" ")[2] for line in compress(lines, keep.tolist())]
            )
            for lines, keep in zip(blocks, verdicts)
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
                "n_repeated_blocks": np.bincount(
                    page[~kept & repeated], minlength=len(batch)
                ),
                "n_marked_blocks": np.bincount(
                    page[~kept & ~repeated], minlength=len(batch)
                ),
            }
        )
