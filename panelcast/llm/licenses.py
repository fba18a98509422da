"""Licence detection using templates compiled to word-level finite automata.

A template's mandatory words become a chain of states. An optional region adds an epsilon transition
that skips its words, and a replaceable region adds a chain of wildcard transitions with early exits.
Transitions only go forward, so one pass matches all start positions in a batch of texts.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from panelcast.llm.batches import (
    to_list_array,
    to_struct_array,
    map_lists,
    sizes_to_offsets,
    sizes_of,
)
from panelcast.llm.license_templates import TEMPLATES, Template
from panelcast.llm.rows import pack_columns, unpack_columns
from panelcast.llm.text import plain_words, split_plain_words

_ANY_WORD, _NO_WORD = -1, -2
_WILDCARD_PATTERN = re.compile(r"<<var;name=\w+;words=(\d+)-(\d+)>>")
_MATCH_SCHEMA = "template string, label string, start int, end int, n_mandatory int"
# Matching this many mandatory words scores 0.5; each further multiple halves the distance to 1.
_WORDS_PER_HALVING = 3


class Automaton(NamedTuple):
    """An NFA with ``(symbol, target)`` edges per state. It starts at 0 and accepts at the last."""

    edges: list[list[tuple[int, int]]]
    first_words: list[int]
    mandatory_words: list[int]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, template ``matches``, their sorted ``labels`` and a ``score``.

    Each match has a ``template``, ``label``, ``n_mandatory`` word count, and zero-based ``start``
    and ``end`` word offsets. Mandatory words must match exactly, and optional words match greedily.
    Matches are sorted by start, then template order. The score is 0 without a match and approaches
    1 as the largest ``n_mandatory`` grows. Null text is treated as having no words.
    """
    vocabulary: dict[str, int] = {}
    automata = [compile_template(template.markup, vocabulary) for template in templates]
    words = pa.array(list(vocabulary), pa.string())
    names = pa.array([template.name for template in templates], pa.string())
    labels = pa.array([template.label for template in templates], pa.string())
    n_mandatory = np.array(
        [len(automaton.mandatory_words) for automaton in automata], np.int32
    )

    def scan_batch(texts: pa.ListArray) -> pa.StructArray:
        sizes = sizes_of(texts)
        offsets = sizes_to_offsets(sizes)
        symbols = pc.index_in(texts.flatten(), words).fill_null(len(words)).to_numpy()
        is_present = np.bincount(symbols, minlength=len(words)) > 0
        match_rows = [np.zeros((0, 3), np.int64)]
        for template_id, automaton in enumerate(automata):
            if is_present[automaton.mandatory_words].all():
                match_rows.append(
                    np.insert(
                        _run_automaton(automaton, symbols, offsets),
                        1,
                        template_id,
                        axis=1,
                    )
                )
        starts, template_ids, ends = np.unique(np.vstack(match_rows), axis=0).T
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        matches = to_struct_array(
            template=names.take(template_ids),
            label=labels.take(template_ids),
            start=(starts - offsets[doc_indices]).astype(np.int32),
            end=(ends - offsets[doc_indices]).astype(np.int32),
            n_mandatory=n_mandatory[template_ids],
        )
        matches_by_doc = to_list_array(
            np.bincount(doc_indices, minlength=len(sizes)), matches
        )
        return to_struct_array(n_words=sizes, matches=matches_by_doc)

    return_type = f"n_words long, matches array<struct<{_MATCH_SCHEMA}>>"
    scanned = pack_columns(docs).withColumn(
        "scan", map_lists(plain_words("text"), scan_batch, return_type)
    )
    max_mandatory = coalesce(array_max("scan.matches.n_mandatory"), lit(0))
    results = {
        "n_words": col("scan.n_words"),
        "matches": col("scan.matches"),
        "labels": sort_array(array_distinct("scan.matches.label")),
        "score": 1 - F.pow(0.5, max_mandatory / _WORDS_PER_HALVING),
    }
    return unpack_columns(scanned, docs, results)


def compile_template(markup: str, vocabulary: dict[str, int]) -> Automaton:
    """Compile template markup to an automaton, adding new words to ``vocabulary`` in place.

    Raises ``ValueError`` for unknown or unbalanced markup, and for a template that has no mandatory
    word or can start with a wildcard.
    """
    edges: list[list[tuple[int, int]]] = [[]]
    optional_stack, mandatory_words = [], []

    def add_state(*symbols: int) -> None:
        edges[-1].extend((symbol, len(edges)) for symbol in symbols)
        edges.append([])

    for segment in re.split("(<<.*?>>)", markup):
        if segment == "<<beginOptional>>":
            optional_stack.append(len(edges) - 1)
        elif segment == "<<endOptional>>" and optional_stack:
            add_state(_NO_WORD)
            edges[optional_stack.pop()].append((_NO_WORD, len(edges) - 1))
        elif wildcard := _WILDCARD_PATTERN.fullmatch(segment):
            for count in range(int(wildcard[2])):
                add_state(
                    *(
                        [_ANY_WORD]
                        if count < int(wildcard[1])
                        else [_ANY_WORD, _NO_WORD]
                    )
                )
        elif segment.startswith("<<"):
            raise ValueError(f"Unexpected markup {segment}")
        else:
            for word in split_plain_words(segment):
                add_state(vocabulary.setdefault(word, len(vocabulary)))
                mandatory_words += [] if optional_stack else [vocabulary[word]]

    first_symbols, epsilon_closure = set(), {0}
    for state, transitions in enumerate(edges):
        if state in epsilon_closure:
            first_symbols.update(symbol for symbol, _ in transitions)
            epsilon_closure.update(
                target for symbol, target in transitions if symbol == _NO_WORD
            )
    if optional_stack or not mandatory_words or _ANY_WORD in first_symbols:
        raise ValueError(
            "A template must close its regions, begin with wording and require some"
        )
    return Automaton(edges, sorted(first_symbols - {_NO_WORD}), mandatory_words)


def _run_automaton(
    automaton: Automaton, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the maximal matches as ``(start, end)`` offsets into the concatenated texts."""
    starts = np.flatnonzero(np.isin(symbols, automaton.first_words))
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    # Each run is a row of (start offset, current offset, end offset of its text).
    runs_by_state = defaultdict(
        list, {0: [np.column_stack([starts, starts, text_ends])]}
    )
    while runs_by_state:
        state = min(runs_by_state)
        parts = runs_by_state.pop(state)
        runs = parts[0] if len(parts) == 1 else np.unique(np.vstack(parts), axis=0)
        if state == len(automaton.edges) - 1:
            runs = runs[np.lexsort([-runs[:, 1], runs[:, 0]]), :2]
            return runs[np.diff(np.maximum.accumulate(runs[:, 1]), prepend=-1) > 0]
        for symbol, target in automaton.edges[state]:
            next_runs = runs
            if symbol != _NO_WORD:
                next_runs = runs[runs[:, 1] < runs[:, 2]]
                next_runs = next_runs[
                    (symbols[next_runs[:, 1]] == symbol) | (symbol == _ANY_WORD)
                ] + (0, 1, 0)
            if len(next_runs):
                runs_by_state[target].append(next_runs)
    return np.zeros((0, 2), np.int64)
