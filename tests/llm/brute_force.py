"""Brute-force reference implementations of the corpus operators. They share no code with the library."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby, permutations, product
from math import floor, fsum, log, log10
from statistics import fmean, variance
from zlib import crc32

import xxhash

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_benchmark_ngrams(items: list[tuple]) -> dict[tuple, set[str]]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = _tokenize_normalized(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])] |= (
                set() if item_id is None else {str(item_id)}
            )
    return dict(ngram_index)


def measure_overlap(text: str | None, ngram_index: dict[tuple, set[str]]) -> tuple:
    words = _tokenize_normalized(text)
    matched_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if (ngram := tuple(words[start : start + size])) in ngram_index:
                matched_positions.update(range(start, start + size))
                item_ids |= ngram_index[ngram]
    return (
        len(words),
        len(matched_positions),
        len(item_ids),
        digest(",".join(sorted(item_ids))),
        bool(matched_positions),
    )


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(LOWER_ASCII))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def hamming_groups(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            groups[left] |= groups[right]
            groups |= dict.fromkeys(groups[right], groups[left])
    return groups


def simhash_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    groups = hamming_groups({value for _, value in fingerprints})
    return [
        (
            doc_id,
            f"{value:016x}",
            min(
                (i for i, v in fingerprints if v in groups[value] and i is not None),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def find_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_spans(text: str | None) -> list[tuple]:
    detectors = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def serialize_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def summarize_spans(spans: list[tuple], kinds: list[str]) -> tuple:
    return *(sum(span[0] == kind for span in spans) for kind in kinds), digest(
        serialize_spans(spans)
    )


def remove_boilerplate(
    pages: list[tuple], max_ratio: float, min_pages: int, count_duplicates=True
) -> list[str | None]:
    def trim(line: str) -> str:
        return line.strip(" \t\v\f\r")

    corpus = pages if count_duplicates else set(pages)
    totals = Counter(host for host, _ in corpus)
    counts = Counter(
        (host, line)
        for host, text in corpus
        for line in set(map(trim, (text or "").split("\n")))
        if line
    )
    boilerplate = {
        key
        for key, n in counts.items()
        if n >= min_pages and n / totals[key[0]] > max_ratio
    }
    return [
        text
        and "\n".join(x for x in text.split("\n") if (host, trim(x)) not in boilerplate)
        for host, text in pages
    ]


def compute_rule_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def find_repeated_span_starts(texts: list[bytes], length: int) -> list[list[int]]:
    seen, starts_by_text = set(), [[] for _ in texts]
    for starts, data in zip(starts_by_text, texts):
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                starts.append(start)
            seen.add(data[start : start + length])
    return starts_by_text


def remove_repeated_spans(texts: list[str | None], length: int = 100) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    results = []
    for data, starts in zip(encoded, find_repeated_span_starts(encoded, length)):
        repeat_mask = bytearray(len(data))
        for start in starts:
            repeat_mask[start : start + length] = b"\1" * length
        deduped = bytes(byte for byte, flag in zip(data, repeat_mask) if not flag)
        results.append(
            (
                len(data),
                sum(repeat_mask),
                sum(flag for flag, _ in groupby(repeat_mask)),
                sha256(deduped).hexdigest(),
            )
        )
    return results


def _tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def allocate_capped_shares(total, capacities, weights):
    """Allocate ``total`` by weight, capping each share at its capacity and redistributing the excess."""
    shares, pending = {}, {name: Fraction(weights.get(name, 1)) for name in capacities}
    while pending:
        rate = (total - sum(shares.values())) / sum(pending.values())
        capped = {
            name: capacities[name]
            for name, weight in pending.items()
            if capacities[name] < weight * rate
        }
        shares |= capped or {name: weight * rate for name, weight in pending.items()}
        pending = {
            name: weight for name, weight in pending.items() if name not in shares
        }
    return shares


def audit_filters(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Return per-step metrics for every permutation of the five filters, applied to each source's documents."""

    def get_failed_filters(doc_id: int | None, text: str) -> set[str]:
        words = split_words(text)
        same_text_ids = [
            i for i, other, _ in docs if (other or "") == text and i is not None
        ]
        failure_flags = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * sum(char in string.ascii_uppercase for char in text) > 5 * len(text),
            any(char in "#$%&*|" for char in text),
            any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
        )
        return {
            filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed
        }

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    docs_by_source = defaultdict(list)
    rows = []
    shapley = Counter()
    for doc_id, text, source in docs:
        docs_by_source[source or ""].append(
            (doc_id, get_failed_filters(doc_id, text or ""))
        )
    for (source_key, source_docs), order in product(
        docs_by_source.items(), permutations("ABCDE")
    ):
        remaining, dropped_earlier = source_docs, []
        for step, filter_id in enumerate(order, 1):
            dropped, remaining = [doc for doc in remaining if filter_id in doc[1]], [
                doc for doc in remaining if filter_id not in doc[1]
            ]
            n_redundant = sum(filter_id in doc[1] for doc in dropped_earlier)
            n_exclusive = sum(doc[1] == {filter_id} for doc in source_docs)
            drops_by_label = (
                sum(doc[0] in labelled_ids for doc in dropped)
                for labelled_ids in (good_ids, toxic_ids)
            )
            rows.append(
                (
                    source_key,
                    "".join(order),
                    step,
                    len(remaining),
                    len(dropped),
                    n_redundant,
                    n_exclusive,
                    *drops_by_label,
                )
            )
            shapley[source_key, filter_id] += len(dropped)
            dropped_earlier += dropped
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def rank_by_importance(
    docs: list[tuple],
    target: list[str | None],
    sizes=(1,),
    n_buckets=10_000,
    percent=10,
) -> list:
    def hash_ngrams(text: str | None) -> list[int]:
        words = _tokenize_normalized(text)
        ngrams = (
            " ".join(words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        )
        return [crc32(ngram.encode()) % n_buckets for ngram in ngrams]

    def compute_log_ratio(bucket: int) -> int:
        return floor(
            1000
            * log(
                (target_counts[bucket] + 1)
                * (source_total + n_buckets)
                / ((source_counts[bucket] + 1) * (target_total + n_buckets))
            )
        )

    def score_document(doc_id: int | None, text: str | None) -> tuple:
        weight = sum(map(compute_log_ratio, hash_ngrams(text)))
        id_hash = int(digest("2024" if doc_id is None else f"2024:{doc_id}")[:8], 16)
        return (
            doc_id,
            len(hash_ngrams(text)),
            weight,
            weight + floor(-1000 * log(-log((id_hash + 0.5) / 4294967296))),
        )

    source_counts, target_counts = (
        Counter(bucket for text in texts for bucket in hash_ngrams(text))
        for texts in ([d[1] for d in docs], target)
    )
    source_total = source_counts.total()
    target_total = target_counts.total()
    rows = [score_document(*doc) for doc in docs]
    eligible = [
        i for i, (_, text) in enumerate(docs) if len(_tokenize_normalized(text)) >= 20
    ]
    eligible.sort(key=lambda i: (-rows[i][3], rows[i][0] is None, rows[i][0] or 0))
    ranks = {
        i: rank for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(rows)]


class LanguageModel:
    """Counter-based n-gram model with interpolated absolute discounting. ``keep`` quantises each stored probability."""

    def __init__(
        self,
        texts: list[str | None],
        order: int = 3,
        keep=lambda p: 10 ** (round(64 * log10(p)) / 64),
    ):
        self.order = order
        self.keep = keep
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.totals = Counter(
            {history: counts.total() for history, counts in self.after.items()}
        )
        count_of_counts = Counter(
            (len(history), n)
            for history, counts in self.after.items()
            for n in counts.values()
        )
        self.discounts = [
            (count_of_counts[size, 1] + 1)
            / (count_of_counts[size, 1] + 2 * count_of_counts[size, 2] + 2)
            for size in range(order)
        ]

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (" begin", *split_words((text or "").translate(LOWER_ASCII)), " end")
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history: tuple, token: str) -> float:
        if not history:
            return (self.after[()][token] + 1) / (
                self.totals[()] + len(self.after[()]) + 1
            )
        backoff_prob = self.probability(history[1:], token)
        total = self.totals[history]
        if not total:
            return backoff_prob
        counts = self.after[history]
        discount = self.discounts[len(history)]
        discounted_prob = (
            self.keep((counts[token] - discount) / total) if token in counts else 0
        )
        return (
            discounted_prob + self.keep(discount * len(counts) / total) * backoff_prob
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.steps(text)
        base_score = fsum(log10(self.probability((), token)) for _, token in ngrams)
        n_known = sum(token in self.after[()] for _, token in ngrams)
        return (
            len(ngrams),
            n_known,
            self.totals[()],
            base_score,
            fsum(log10(self.probability(*ngram)) for ngram in ngrams),
        )


def allocate_tree_budgets(
    total, capacities: dict[tuple, int], weights: list[dict], depth: int = 0
) -> dict[tuple, Fraction]:
    """Recursively allocate a budget over the tree whose leaves are the paths in ``capacities``."""
    if depth == len(weights):
        return dict.fromkeys(capacities, total)
    branches = defaultdict(dict)
    for path, capacity in capacities.items():
        branches[path[depth]][path] = capacity
    shares = allocate_capped_shares(
        total,
        {name: sum(leaves.values()) for name, leaves in branches.items()},
        weights[depth],
    )
    branch_budgets = (
        allocate_tree_budgets(shares[name], leaves, weights, depth + 1)
        for name, leaves in branches.items()
    )
    return {
        path: budget for budgets in branch_budgets for path, budget in budgets.items()
    }


def language_predictions(examples: list[tuple], texts: list[str | None]) -> list[tuple]:
    def rank_ngrams(text: str | None, size: int) -> dict[str, int]:
        words = Counter(
            "".join(
                char if char.isalpha() else " " for char in (text or "").lower()
            ).split()
        )
        ngrams = Counter()
        for (word, n), length in product(words.items(), (1, 2, 3)):
            for start in range(len(word) + 3 - length):
                ngrams[f" {word} "[start : start + length]] += n
        del ngrams[" "]
        return {
            ngram: rank
            for rank, ngram in enumerate(
                sorted(ngrams, key=lambda g: (-ngrams[g], len(g), g))[:size]
            )
        }

    def predict_language(ranks: dict[str, int]) -> tuple:
        if not (ranks and profiles):
            return "und", 0.0
        max_penalty = max(map(len, profiles.values()))
        distance, lang = min(
            (
                sum(
                    (
                        min(abs(profile[ngram] - rank), max_penalty)
                        if ngram in profile
                        else max_penalty
                    )
                    for ngram, rank in ranks.items()
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return lang, 1 - distance / (max_penalty * len(ranks))

    languages = {lang for lang, _ in examples} - {None}
    profiles = {
        lang: rank_ngrams(
            " ".join(text or "" for label, text in examples if label == lang), 1000
        )
        for lang in languages
    }
    return [predict_language(rank_ngrams(text, 300)) for text in texts]


def evaluate_host_filter(pages: list[tuple]) -> list[tuple]:
    """Return each page's keep flag and its host's failure rate, smoothed with a beta prior fitted to all hosts."""

    def fails_quality_rules(text: str | None) -> bool:
        n_words, n_chars, n_symbols, n_dup_lines, _, base_failed = compute_rule_metrics(
            text
        )
        n_lines = sum(bool(split_words(line)) for line in (text or "").split("\n"))
        n_uppercase_runs = sum(
            is_upper and len(list(run)) > 1
            for is_upper, run in groupby(text or "", str.isupper)
        )
        checks = (
            n_symbols <= 0.1 * n_words,
            n_dup_lines <= 0.3 * n_lines,
            n_uppercase_runs <= 0.5 * n_words,
        )
        return base_failed or not (
            2 * n_words <= n_chars <= 12 * n_words and all(checks)
        )

    outcomes = [(host, fails_quality_rules(text)) for host, text in pages]
    flags_by_host = defaultdict(list)
    for host, failed in outcomes:
        flags_by_host[host].append(failed)
    if not pages:
        return []
    rates = list(map(fmean, flags_by_host.values()))
    noise = fmean(1 / len(flags) for flags in flags_by_host.values())
    mean = fmean(rates)
    true_variance = (variance(rates) - mean * (1 - mean) * noise) / (1 - noise)
    prior_strength = (
        min(max(mean * (1 - mean) / true_variance - 1, 2), 1000)
        if true_variance > 0
        else 1000
    )
    smoothed_rates = {
        host: (sum(flags) + prior_strength * mean) / (len(flags) + prior_strength)
        for host, flags in flags_by_host.items()
    }
    return [
        (not failed and smoothed_rates[host] <= 0.5, smoothed_rates[host])
        for host, failed in outcomes
    ]
