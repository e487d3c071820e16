"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from statistics import fmean
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers
import xxhash

from traitlens.llm.edit_paths import EditCosts
from traitlens.llm.tokenizer import vocabulary_path


def load_reference_encoder(name: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes whole texts with the tokenizer's native library."""
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        )
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def min_component_keys(
    keys: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum key in each node's connected component; `adjacency` must be symmetric."""
    labels = np.arange(len(keys))
    for src, dst in np.argwhere(np.triu(adjacency, 1)):
        labels[labels == labels[src]] = labels[dst]
    members = defaultdict(list)
    for key, label in zip(keys, labels, strict=True):
        members[label] += [] if key is None else [key]
    return [min(members[label], default=None) for label in labels]


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distances(fingerprints: Sequence[int]) -> np.ndarray:
    return np.array([[(a ^ b).bit_count() for b in fingerprints] for a in fingerprints])


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(assignment, text, re.I | re.A) if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *m.span()) for kind, matches in matches_by_kind.items() for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def repeated_byte_masks(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return a mask per text of the bytes covered by a window that occurs more than once."""
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks, strict=True):
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def find_contamination(
    texts: Iterable[str | None], items: Iterable[tuple[int | None, str | None]]
) -> list[tuple[np.ndarray, list[int]]]:
    """Return each text's mask of words covered by benchmark n-grams and the matching item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, 1) if words else 0):
            ids_by_ngram[words[i : i + 10]].add(item_id)
    results, lengths = [], set(map(len, ids_by_ngram))
    for words in map(tokenize, texts):
        hit_mask = np.zeros(len(words), bool)
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ids_by_ngram.get(words[i : i + length]):
                    hit_mask[i : i + length] = True
                    matched_ids |= item_ids
        results.append((hit_mask, sorted(matched_ids - {None})))
    return results


class Scores(NamedTuple):
    n_words: int
    n_own: int
    of_own: float | None
    of_words: float


class KneserNey:
    """Dictionary-based Kneser-Ney language model using the textbook recursion."""

    def __init__(self, texts: Iterable[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for size in range(order, 0, -1):
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            n = Counter(counts.values())
            for k in (1, 2, 3):
                estimable = n[k] and n[1] + n[2]
                d = (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if estimable
                    else 0
                )
                self.discounts[size, k] = d if 0 < d < k else k / 2
            counts = Counter(gram[1:] for gram in counts)
        self.totals = {
            context: sum(freqs.values()) for context, freqs in self.followers.items()
        }
        self.freed = {
            context: sum(self.discount(context, count) for count in freqs.values())
            for context, freqs in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        symbols = [("begin", 0)] * (self.order - 1)
        previous = (None, 0)
        for word in (text or "").encode().split():
            previous = (word, previous[1] + 1 if word == previous[0] else 0)
            symbols.append(previous)
        symbols.append(("end", 0))
        return [
            tuple(symbols[i : i + self.order])
            for i in range(len(symbols) - self.order + 1)
        ]

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1, min(count, 3)] if count else 0

    def probability(self, context: tuple, word: object) -> float:
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(context[1:], word) if context else uniform_prob
        if context not in self.totals:
            return backoff_prob
        count = self.followers[context].get(word, 0)
        discounted_count = count - self.discount(context, count)
        return (discounted_count + self.freed[context] * backoff_prob) / self.totals[
            context
        ]

    def log_perplexity(self, text: str | None) -> float:
        grams = self.grams(text)
        return -sum(
            math.log(self.probability(gram[:-1], gram[-1])) for gram in grams
        ) / len(grams)

    def scores(self, text: str | None) -> Scores:
        grams, novel_nlls = self.grams(text), []
        for *context, word in grams:
            prob = self.probability(tuple(context), word)
            if prob <= 0.5 or word not in self.followers.get(tuple(context), ()):
                novel_nlls.append(-math.log(prob))
        unigram_nll = fmean(-math.log(self.probability((), gram[-1])) for gram in grams)
        return Scores(
            len(grams) - 1,
            len(novel_nlls),
            fmean(novel_nlls) if novel_nlls else None,
            unigram_nll,
        )


class QualityClassifier:
    """Trigram perplexity classifier with thresholds calibrated on held-out texts."""

    def __init__(
        self,
        training: Iterable[str],
        held_out: Iterable[str],
        tail_share: float = 0.001,
    ):
        self.model = KneserNey(training, 3)
        scores = list(map(self.model.scores, held_out))
        self.unknown = -math.log(self.model.probability((), "any unknown word"))
        self.end = -math.log(self.model.probability((), ("end", 0)))
        self.upper = self.quantile(
            [(self.without_end(s), s.n_own) for s in scores], tail_share
        )
        self.lower = -self.quantile(
            [(-s.of_words, s.n_words + 1) for s in scores], tail_share
        )

    def without_end(self, scores: Scores) -> float:
        if not (scores.n_words and scores.n_own):
            return 0
        return (scores.of_own * (scores.n_words + 1) - self.end) / scores.n_words

    @staticmethod
    def quantile(
        means_and_counts: Sequence[tuple[float, int]], tail_share: float
    ) -> float:
        values, n = np.array(means_and_counts).T
        empirical_tail = max(min(3 / len(values), 0.25), tail_share)
        median, octile, tail_quantile = np.quantile(
            values,
            [0.5, 0.875, 1 - empirical_tail],
            method="inverted_cdf",
            weights=n / (n + 50),
        )
        return tail_quantile + (octile - median) / 2 * math.log2(
            empirical_tail / tail_share
        )

    def verdict(self, text: str | None) -> tuple[float, float, bool]:
        """Return the text's perplexity bounds (novel-token max, unigram min) and if it passes."""
        n_words, n_novel, novel_nll, unigram_nll = self.model.scores(text)
        n_unknown = max(n_novel - 2 + n_novel / (n_words + 1), 0)
        gibberish_nll = (n_unknown * self.unknown + self.end) / max(n_novel, 1)
        quantile_nll = (n_words * self.upper + self.end) / (n_words + 1)
        weight = math.sqrt(n_novel / (n_novel + 50))
        max_nll = weight * quantile_nll + (1 - weight) * max(
            gibberish_nll, quantile_nll
        )
        min_nll = math.sqrt((n_words + 1) / (n_words + 51)) * self.lower
        passes = n_words > 0 and (novel_nll or 0) <= max_nll and unigram_nll >= min_nll
        return math.exp(max_nll), math.exp(min_nll), bool(passes)


def phrase_counts(
    rows: Iterable[tuple[str | None, str | None]], max_words: int = 5
) -> Counter:
    """Count the phrases in (language, text) rows, keyed by (language, word tuple)."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for size in range(1, max_words + 1):
                phrases = (words[i : i + size] for i in range(len(words) - size + 1))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def collocations(
    counts: Counter, min_count: int, top_k: int, percent: int = 100
) -> list[tuple]:
    """Return (language, rank, phrase, count, left count, right count, total words, score) rows."""
    totals = Counter()
    max_superphrase_counts = Counter()
    ranked = defaultdict(list)
    candidates = {
        key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1
    }
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    for (lang, words), a in candidates.items():
        for size in range(2, len(words)):
            for inner in (words[i : i + size] for i in range(len(words) - size + 1)):
                max_superphrase_counts[lang, inner] = max(
                    max_superphrase_counts[lang, inner], a
                )
    for (lang, words), a in candidates.items():
        if 100 * max_superphrase_counts[lang, words] < percent * a:
            n, splits = totals[lang], []
            for k in range(1, len(words)):
                left = counts[lang, words[:k]]
                right = counts[lang, words[k:]]
                splits.append(
                    (" ".join(words), a, left, right, n, 1000 * a * n // (left * right))
                )
            ranked[lang].append(min(splits, key=lambda split: split[-1]))
    for rows in ranked.values():
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [
        (lang, n, *row)
        for lang in ranked
        for n, row in enumerate(ranked[lang][:top_k], 1)
    ]


def sort_by_turn(rows: Iterable[tuple]) -> list[tuple[int | None, str, str]]:
    """Sort a conversation's (turn, role, text) rows; null roles and texts become empty strings."""

    def sort_key(row: tuple) -> tuple:
        turn, role, text = row
        digest = hashlib.sha256(text.encode()).digest()
        return (
            -math.inf if turn is None else turn,
            role.encode(),
            text[:64].encode(),
            digest,
        )

    return sorted(
        ((turn, role or "", text or "") for turn, role, text in rows), key=sort_key
    )


def detect_faults(rows: Sequence[tuple]) -> str:
    faults, seen = "", set()
    for _, role, text in rows:
        ending = text.rstrip(" \t\n\v\f\r")[-1:]
        faults += (
            "b"
            if not ending
            else "d" if (role, text) in seen else "t."[ending in ".!?"]
        )
        seen.add((role, text))
    return faults


def min_cost_audit(
    initials: Sequence[str], faults: str, costs: EditCosts
) -> tuple[int, str]:
    """Return the minimum cost and its edit script, using backward dynamic programming.

    Each step keeps the best script for the remaining rows per possible preceding role initial.
    """
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    infeasible = math.inf, ""

    def relax_insertions(best: dict) -> dict:
        for state in list(transitions) * len(transitions):
            cost, audit = best[transitions[state][-1]]
            best[state] = min(best[state], (cost + costs.insert, "I" + audit))
        return best

    dp = relax_insertions({"": (0, ""), "s": infeasible, "u": infeasible, "a": (0, "")})
    for initial, fault in reversed(list(zip(initials, faults, strict=True))):
        penalty = {".": 0, "t": costs.truncated}.get(fault, math.inf)
        best = {}
        for state, allowed in transitions.items():
            edges = [
                (costs.delete, "D", state),
                (costs.rerole + penalty, "R", allowed[-1]),
            ]
            edges += [(penalty, "K", initial)] * (initial in list(allowed))
            best[state] = min(
                (cost + dp[dst][0], edit + dp[dst][1]) for cost, edit, dst in edges
            )
        dp = relax_insertions(best)
    return dp[""]


def repair(
    conversation: Iterable[tuple], costs: EditCosts
) -> tuple[tuple, list[tuple]]:
    """Return a conversation's report (without its key) and repaired (role, text, old turn) rows."""
    rows = sort_by_turn(conversation)
    initials = [role[:1] for _, role, _ in rows]
    faults = detect_faults(rows)
    cost, audit = min_cost_audit(initials, faults, costs)
    repaired, row_iter = [], iter(rows)
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(row_iter)
        expected_role = (
            "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
        )
        repaired += [(role if edit == "K" else expected_role, text, turn)] * (
            edit != "D"
        )
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _, _ in repaired))

    turns = {turn for turn, _, _ in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    transcript = "\n".join(f"{role}:{text}" for role, text, _ in repaired)
    digest = hashlib.sha256(transcript.encode()).hexdigest()
    return (
        gaps,
        *map(faults.count, "bdt"),
        illegal_transitions,
        cost,
        audit,
        digest,
    ), repaired
