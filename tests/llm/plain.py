"""Brute-force reference implementations of the corpus operators, in plain Python."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import log2


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_lines(texts: list[str | None], width: int = 3) -> list[str | None]:
    seen, cleaned = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if words(line)]
        for start in range(len(non_blank_indices) - width + 1):
            indices = non_blank_indices[start : start + width]
            window = tuple(lines[i].strip(" \t\r\v\f") for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        cleaned.append(
            text and "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return cleaned


def repeat_words(text: str | None) -> int:
    tokens = words(text)
    windows = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(windows)
    return len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )


def get_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def components(texts: list[str | None], width: int, threshold: Fraction) -> list[int]:
    sets, labels = [get_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) > 0
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def compute_target_sizes(
    sizes: dict, weights: dict, budget_share: float, max_repeats: float
) -> dict:
    capped: dict = {}
    while True:
        remaining_budget = budget_share * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in shares
            if shares[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def get_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def peak_entropy(text: str, window: int) -> float:
    window_counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    return max(
        -sum(n / window * log2(n / window) for n in counts) for counts in window_counts
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text: str | None, patterns: dict) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
