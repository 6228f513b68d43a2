"""Licence detection for the files in a directory tree.

Passages are matched against licence templates by the cosine similarity of sparse TF-IDF vectors. A file
with no notice of its own inherits from the nearest enclosing directory that contains a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    struct,
    substring_index,
    when,
)

from chartwork.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pair_counts,
    expand_ranges,
)
from chartwork.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from chartwork.llm.tasks import make_text_udf
from chartwork.llm.words import Words
from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying)([._-][^/]*)?\z"
# Maximum number of paragraphs a header can span. BSD licence clauses, for example, span several.
_MAX_PARAGRAPHS = 4
_PASSAGES_PER_BATCH = 1024
_NOTICES_TYPE = pa.list_(pa.struct({"license": pa.string(), "cosine": pa.float64()}))

Templates = Sequence[tuple[str, str]]


def find_notices(
    text: Column | str, templates: Templates = TEMPLATES, min_cosine: float = 0.8
) -> Column:
    """Return the licence notices in a text as an array of ``license`` and ``cosine``, best match first.

    Each line, each window of up to four paragraphs and the full text are matched to the most similar of
    the ``templates``, which are (licence, text) pairs. Among overlapping passages, the one matching the
    most template words is kept. Ties are broken by licence name. "All rights reserved" sorts last, since
    many notices that do grant a licence begin with it. A null text yields an empty array.
    """
    match = partial(
        _match_templates, index=_TemplateIndex.of(templates), min_cosine=min_cosine
    )
    return make_text_udf(match, "array<struct<license: string, cosine: double>>")(text)


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, min_cosine: float = 0.8
) -> DataFrame:
    """Resolve the licence of each file, returning its ``doc_id`` and ``path`` with these columns:

    - ``license`` and ``cosine``: the file's best-matching notice, falling back to that of the nearest
      directory (its own or an ancestor) with a file named like LICENSE or COPYING. If there are several,
      the best match is used, with ties broken by path. A licence file with no match yields
      ``NOASSERTION``, so that its subtree doesn't inherit an ancestor's licence.
    - ``origin``: ``own`` or ``inherited``, and ``declared_in``: the path of the declaring file.
    - ``notices``: all :func:`find_notices` matches in the file itself.

    The first four are null if no licence applies. Paths are split on "/" and compared exactly. Rows with
    a null path are excluded from inheritance. Duplicate rows are preserved. Only ``doc_id``, ``path``
    and ``text`` are read.
    """
    path = col("path")
    directory = left(path, length(path) - length(substring_index(path, "/", -1))).alias(
        "directory"
    )
    notices = find_notices("text", templates, min_cosine).alias("notices")
    scanned = materialize(files.select("doc_id", path, directory, notices))

    best_match = get("notices", 0)
    is_license_file = path.rlike(_LICENSE_FILE_PATTERN)
    license_id = coalesce(best_match["license"], when(is_license_file, UNRECOGNIZED))
    own_license = struct(
        license_id.alias("license"),
        best_match["cosine"].alias("cosine"),
        path.alias("declared_in"),
    )
    scanned = scanned.withColumn("own", when(license_id.isNotNull(), own_license))
    resolved = lookup_join(
        scanned,
        _resolve_inherited_licenses(scanned, scanned.filter(is_license_file)),
        "directory",
    )
    origin = when(col("own").isNotNull(), "own").when(
        col("inherited").isNotNull(), "inherited"
    )
    resolved = resolved.withColumn("terms", coalesce("own", "inherited"))
    return resolved.select(
        "doc_id", "path", "terms.*", origin.alias("origin"), "notices"
    )


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the ``inherited`` licence of each ``directory``, joining to ancestors per directory, not per file."""
    priority = [
        col("own.license") == ALL_RIGHTS_RESERVED,
        desc("own.cosine"),
        "path",
        "own.license",
    ]
    declared = first_per_group(license_files, ["directory"], priority)
    declared = declared.select(
        col("directory").alias("ancestor"), col("own").alias("inherited")
    )
    depths = explode(sequence(lit(0), regexp_count("directory", lit("/"))))
    ancestors = (
        drop_null_rows(files, "directory")
        .select("directory")
        .distinct()
        .withColumn("depth", depths)
    )
    ancestors = ancestors.withColumn(
        "ancestor",
        expr("IF(depth = 0, '', concat(substring_index(directory, '/', depth), '/'))"),
    )
    licensed_ancestors = lookup_join(ancestors, declared, "ancestor", "inner")
    return licensed_ancestors.groupBy("directory").agg(
        max_by("inherited", "depth").alias("inherited")
    )


@dataclass(frozen=True)
class _TemplateIndex:
    """Inverted index of L2-normalized TF-IDF template vectors, with each template's licence and word count.

    ``postings`` holds per-term offsets into ``templates`` and ``weights``. IDF is computed from the
    templates only, so a file's result doesn't depend on the other files scanned. The last entry of
    ``idf`` is for out-of-vocabulary words.
    """

    licenses: tuple[str, ...]
    sizes: np.ndarray
    terms: pa.Array
    idf: np.ndarray
    postings: np.ndarray
    templates: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, templates: Templates) -> _TemplateIndex:
        licenses, template_texts = zip(*sorted(templates))
        words = Words.of(pa.array(template_texts)).folded()
        terms = words.vocabulary.unique()
        codes = pc.index_in(words.vocabulary, terms).to_numpy()[words.codes]
        term, template, term_freq = pair_counts(codes, parent_indices(words.offsets))
        doc_freq = np.bincount(term, minlength=len(terms) + 1)
        idf = 1 + np.log((1 + len(licenses)) / (1 + doc_freq))
        weights = (1 + np.log(term_freq)) * idf[term]
        weights /= np.sqrt(np.bincount(template, weights**2))[template]
        return cls(
            licenses,
            np.diff(words.offsets),
            terms,
            idf,
            sizes_to_offsets(doc_freq),
            template,
            weights,
        )

    def codes(self, words: Words) -> np.ndarray:
        """Encode each word as a term id. Out-of-vocabulary words get distinct ids after the known terms."""
        encoded = pa.concat_arrays([self.terms, words.vocabulary]).dictionary_encode()
        return encoded.indices.to_numpy()[len(self.terms) :][words.codes]

    def cosines(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix of passages (rows) against templates (columns)."""
        passage, term, term_freq = pair_counts(parent_indices(offsets), codes)
        term = np.minimum(term, len(self.terms))
        weights = (1 + np.log(term_freq)) * self.idf[term]
        weights /= np.sqrt(np.bincount(passage, weights**2))[passage]
        sizes = np.diff(self.postings)[term]
        posting_indices = expand_ranges(self.postings[term], sizes)
        shape = (len(offsets) - 1, len(self.licenses))
        flat_indices = (
            np.repeat(passage, sizes) * shape[1] + self.templates[posting_indices]
        )
        products = np.repeat(weights, sizes) * self.weights[posting_indices]
        return np.bincount(flat_indices, products, np.prod(shape)).reshape(shape)


def _match_templates(
    texts: pa.Array, index: _TemplateIndex, min_cosine: float
) -> pa.Array:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    words = Words.of(lines.flatten()).folded()
    codes = index.codes(words)
    text_offsets = words.offsets[lines.offsets.to_numpy()]
    matches = []
    for starts, sizes in _iter_passage_batches(words.offsets, text_offsets):
        cosines = index.cosines(
            codes[expand_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        for passage in np.flatnonzero(cosines.max(axis=1) >= min_cosine):
            template = cosines[passage].argmax()
            cosine = round(cosines[passage, template], 9)
            span = slice(starts[passage], starts[passage] + sizes[passage])
            matches.append(
                (
                    -cosine * index.sizes[template],
                    index.licenses[template],
                    cosine,
                    span,
                )
            )

    notices_by_text: list[dict[str, float]] = [{} for _ in range(len(texts))]
    is_matched = np.zeros(len(codes), bool)
    for _, license_id, cosine, span in sorted(matches):
        if not is_matched[span].any():
            is_matched[span] = True
            notices = notices_by_text[
                np.searchsorted(text_offsets, span.start, side="right") - 1
            ]
            notices[license_id] = max(cosine, notices.get(license_id, 0))

    def sort_key(notice: tuple[str, float]) -> tuple[bool, float, str]:
        license_id, cosine = notice
        return license_id == ALL_RIGHTS_RESERVED, -cosine, license_id

    return pa.array(
        [sorted(notices.items(), key=sort_key) for notices in notices_by_text],
        _NOTICES_TYPE,
    )


def _iter_passage_batches(
    line_offsets: np.ndarray, text_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start offsets and word counts for all distinct lines, paragraph windows and texts."""
    paragraph_offsets = np.union1d(
        line_offsets[:-1][np.diff(line_offsets) == 0], text_offsets
    )
    windows = [
        (line_offsets, 1),
        (text_offsets, 1),
        *((paragraph_offsets, n) for n in range(1, _MAX_PARAGRAPHS + 1)),
    ]
    starts = np.concatenate([offsets[:-width] for offsets, width in windows])
    stops = np.concatenate([offsets[width:] for offsets, width in windows])
    text_ends = text_offsets.take(
        np.searchsorted(text_offsets, starts, side="right"), mode="clip"
    )
    is_valid = (starts < stops) & (stops <= text_ends)
    starts, sizes, _ = pair_counts(starts[is_valid], (stops - starts)[is_valid])
    for i in range(0, len(starts), _PASSAGES_PER_BATCH):
        yield starts[i : i + _PASSAGES_PER_BATCH], sizes[i : i + _PASSAGES_PER_BATCH]
