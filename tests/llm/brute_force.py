"""Brute-force reference implementations of the text operators."""

import re
import string
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise
from math import ceil, exp, floor, log, log2
from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

VOCABULARY_SIZE = 10_000_000

SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def simhash_fingerprint(text: str | None) -> int:
    words = split_on_whitespace((text or "").translate(_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def components(points: list[int], radius: int) -> dict[int, frozenset[int]]:
    """Map each point to its connected component using all-pairs Hamming distances."""
    unvisited, component_by_point = set(points), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            unvisited -= neighbors
            members += neighbors
        component_by_point.update(dict.fromkeys(members, frozenset(members)))
    return component_by_point


def find_secret_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def score_toxicity(model, text: str | None) -> float:
    """Score a text with a fitted model, summing linear terms and pairwise interactions directly."""
    words = [
        "".join(letter.lower()[0] for letter in word) for word in normalized_words(text)
    ]
    hashes = {crc32(word[:size].encode()) for word in words for size in (None, 4, 6, 8)}
    logit = model.bias.item()
    previous_factors = np.zeros((0, model.parameters.shape[1] - 1))
    for term_hash in hashes:
        mixed = (
            term_hash * factor % 2**32
            for factor in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
        )
        buckets = [value * len(model.parameters) // 2**32 for value in mixed]
        value = max(min(model.emphasis[buckets]), len(hashes) ** -0.5)
        weight, *factors = (value * model.parameters[buckets[0]]).tolist()
        logit += weight + (previous_factors @ factors).sum()
        previous_factors = np.vstack([previous_factors, factors])
    return 1 / (1 + exp(min(-logit, 700)))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def nulls_last_key(value) -> tuple:
    return value is None, value or 0


def find_exact_duplicates(docs: list[tuple]) -> Counter:
    groups, result = defaultdict(list), Counter()
    for doc_id, text in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), nulls_last_key(doc[0]))
    ):
        groups["".join(split_on_whitespace(text))].append(doc_id)
    for text, ids in groups.items():
        result.update(
            (id_, ids[0], len(ids), i == 0, sha256_hex(text))
            for i, id_ in enumerate(ids)
        )
    return result


def find_benchmark_overlap(
    text: str | None, items: list[tuple]
) -> tuple[list[str], set[int], set]:
    """Return the text's words, positions covered by benchmark n-grams, and matching item IDs."""
    words = normalized_words(text)
    index = _build_ngram_index(tuple(items))
    positions = set()
    item_ids = set()
    for size in set(map(len, index)):
        for start in range(len(words) - size + 1):
            if ids := index.get(tuple(words[start : start + size])):
                positions.update(range(start, start + size))
                item_ids |= ids
    return words, positions, item_ids


@cache
def _build_ngram_index(items: tuple[tuple, ...]) -> dict[tuple[str, ...], set]:
    index = defaultdict(set)
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            index[tuple(words[start : start + 10])].add(item_id)
    return index


def top_k_documents(docs: list[tuple], items: list[tuple], k: int = 10) -> Counter:
    """Return the top k documents for each item by scoring every document with BM25."""
    bags = [
        (doc_id, Counter(words))
        for doc_id, text in docs
        if (words := normalized_words(text))
    ]
    n_docs = len(bags)
    total_words = sum(terms.total() for _, terms in bags)
    doc_freq = Counter(term for _, terms in bags for term in terms)

    def score(query_terms: list[str], terms: Counter) -> int:
        length_norm = 100 - 75 + 75 * terms.total() * n_docs // total_words
        return sum(
            floor(1000 * log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
            for term in query_terms
        )

    queries, result = defaultdict(list), Counter()
    for item_id, text in set(items):
        queries[item_id] += normalized_words(text)
    for item_id, query_terms in queries.items():
        scores = [
            (doc_id, bm25)
            for doc_id, terms in bags
            if (bm25 := score(query_terms, terms))
        ]
        scores.sort(key=lambda pair: (-pair[1], nulls_last_key(pair[0])))
        result.update(
            (item_id, rank, *pair) for rank, pair in enumerate(scores[:k], start=1)
        )
    return result


def find_turn_errors(rows: list[tuple]) -> list[str | None]:
    """Return the first failed check for each (turn, role, text) row, or None if it is valid."""
    errors, seen = [], set()
    for _, role, text in rows:
        checks = {
            "blank": not split_on_whitespace(text),
            "duplicate": (role, text) in seen,
            "truncated": not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text),
        }
        errors.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return errors


def repair_conversation(
    rows: list[tuple], rerole=1, delete=2, insert=5, truncated=5
) -> tuple:
    """Return one conversation's repair report by trying every edit from every search state.

    A state is a sequence of role initials. Only the lowest-cost partial repair per state is kept.
    """
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row))
    errors = find_turn_errors(rows)

    def prune(candidates) -> list[tuple]:
        viable = (state for state in candidates if re.fullmatch("s?(ua)*u?", state[2]))
        return list(
            {state[2]: state for state in sorted(viable, reverse=True)}.values()
        )

    def apply_edits(states, options) -> list[tuple]:
        return [
            (cost + edit_cost, audit + edit, initials + initial, lines + line)
            for cost, audit, initials, lines in states
            for edit_cost, edit, initial, line in options
        ]

    def add_insertions(states) -> list[tuple]:
        options = [
            (insert, "I", role[0], (f"{role}:",)) for role in ("user", "assistant")
        ]
        for _ in range(3):
            states = prune(states + apply_edits(states, options))
        return states

    states = [(0, "", "", ())]
    for (_, role, text), error in zip(rows, errors):
        options = [(delete, "D", "", ())]
        if error in (None, "truncated"):
            penalty = truncated if error else 0
            options.append((penalty, "K", role[:1] or "?", (f"{role}:{text}",)))
            for new_role in ("user", "assistant"):
                options.append(
                    (penalty + rerole, "R", new_role[0], (f"{new_role}:{text}",))
                )
        states = prune(apply_edits(add_insertions(states), options))
    complete = (
        state
        for state in add_insertions(states)
        if re.fullmatch("(s?(ua)+)?", state[2])
    )
    cost, audit, _, lines = min(complete)

    turn_numbers = {turn for turn, *_ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    error_counts = map(errors.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *error_counts,
        illegal_transitions,
        cost,
        audit,
        sha256_hex("\n".join(lines)),
    )


class KneserNey:
    """Reference Kneser-Ney model using the textbook recursion over unhashed word n-grams."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.known = {word for text in texts for word in self._tokens(text)}

        counts = Counter(ngram for text in texts for ngram in self._ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.sums = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self._discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.known) + 1 + VOCABULARY_SIZE)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        if (context := ngram[:-1]) not in self.sums:
            counts = followers.values()
            self.sums[context] = sum(discounts[min(freq, 3)] for freq in counts), sum(
                counts
            )
        discount_mass, total = self.sums[context]
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / total

    def perplexity(self, *texts: str | None) -> float:
        probabilities = [
            self.probability(ngram) for text in texts for ngram in self._ngrams(text)
        ]
        return 2 ** (-sum(map(log2, probabilities)) / len(probabilities))

    def repetition(self, *texts: str | None) -> float:
        repeats = [
            len(set(ngram)) == 1 for text in texts for ngram in self._ngrams(text)
        ]
        return sum(repeats) / len(repeats)

    def _ngrams(self, text: str | None) -> list[tuple[str, ...]]:
        words = self._tokens(text)
        padded = [*["<s>"] * (self.order - 1), *words, "</s>"]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    @staticmethod
    def _tokens(text: str | None) -> list[str]:
        word_chars = "0-9a-z\x80-\U0010ffff"
        return re.findall(
            f"[{word_chars}]+|[^{word_chars} \t-\r]+", (text or "").translate(_LOWER)
        )

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]


def quality_verdicts(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Train the quality filter and return (id, perplexity, kept) for each (id, text, lang) row."""
    good_by_id = {
        id_: (id_, 0) not in labels
        for id_, quality in labels
        if None not in (id_, quality)
    }

    def is_held_out(text: str | None) -> bool:
        return text is not None and xxh64_intdigest(text.encode(), 42) % 4 == 0

    model = KneserNey(
        [
            text
            for id_, text, _ in docs
            if good_by_id.get(id_) and not is_held_out(text)
        ],
        3,
    )
    rows = []
    levels = defaultdict(list)
    examples = defaultdict(list)
    for doc_id, text, lang in docs:
        if not split_on_whitespace(text):
            rows.append((doc_id, None, lang, None))
            continue
        texts = [
            other
            for id_, other, _ in docs
            if id_ == doc_id and split_on_whitespace(other)
        ]
        texts = [text] if doc_id is None else texts
        level = ceil(log2(perplexity := model.perplexity(*texts)) * 128)
        has_low_repetition = model.repetition(*texts) <= 0.2
        rows.append((doc_id, perplexity, lang, level if has_low_repetition else None))
        levels[lang].append(level)
        if (
            has_low_repetition
            and doc_id in good_by_id
            and (is_held_out(text) or not good_by_id[doc_id])
        ):
            examples[lang].append((level, good_by_id[doc_id]))
    cutoffs = {lang: _max_kept_level(lang, levels, examples) for lang in levels}
    return [
        (id_, score, lvl is not None and lvl <= cutoffs[lang])
        for id_, score, lang, lvl in rows
    ]


def _max_kept_level(lang: str | None, levels: dict, examples: dict) -> int:
    def find_best_cutoffs(cutoffs, labelled: list[tuple]) -> list[int]:
        losses = [
            sum(4 * (x > cutoff) if good else x <= cutoff for x, good in labelled)
            for cutoff in cutoffs
        ]
        return [cutoff for cutoff, loss in zip(cutoffs, losses) if loss == min(losses)]

    lang_levels = sorted(levels[lang])
    labels = [good for _, good in examples[lang]]
    if sum(labels) >= 4 and not all(labels):
        best = find_best_cutoffs(lang_levels, examples[lang])
        next_level = min(
            (level for level in lang_levels if level > best[-1]), default=best[-1]
        )
        return max(
            level for level in lang_levels if level <= (best[0] + next_level) / 2
        )

    ranked = [
        (
            floor(
                sum(other < level for other in levels[language])
                / len(levels[language])
                * 1000
            ),
            good,
        )
        for language in levels
        for level, good in examples[language]
    ]
    best = (
        find_best_cutoffs(range(1000), ranked)
        if sum(good for _, good in ranked) >= 4
        else [999]
    )
    quantile = (best[len(best) // 2] + 1) / 1000
    pooled_cutoff = next(
        level
        for rank, level in enumerate(lang_levels, start=1)
        if rank / len(lang_levels) >= quantile
    )
    return max([pooled_cutoff, *(level for level, good in examples[lang] if good)])
