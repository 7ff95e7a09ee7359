"""Brute-force Python reference implementation of the linkage rules, for testing jobs that SQL cannot express."""

import csv
import itertools
import math
import re
from collections import defaultdict

import numpy as np

from idweave.schema import LINK_FIELDS


def value(record, name):
    return None if record[name] in ("", "null") else record[name]


def pattern(a, b, containment=True):
    def field_agrees(name):
        x, y = value(a, name), value(b, name)
        return None not in (x, y) and (
            (x in y or y in x) if containment and name == "subname" else x == y
        )

    return "".join(str(int(field_agrees(name))) for name in LINK_FIELDS)


def group_by_birth_date(records):
    blocks = defaultdict(list)
    for record in records:
        if record["dob"] is not None:
            blocks[record["dob"]].append(record)
    return blocks


def candidate_pairs(records, others=None):
    blocks = group_by_birth_date(records)
    if others is None:
        return [
            pair
            for block in blocks.values()
            for pair in itertools.combinations(block, 2)
        ]
    return [
        pair
        for dob, block in group_by_birth_date(others).items()
        for pair in itertools.product(blocks[dob], block)
    ]


def distinct_counts(records):
    return [
        max(len({value(record, name) for record in records}), 1) for name in LINK_FIELDS
    ]


def clamp(probability):
    return np.clip(probability, 1e-6, 1 - 1e-6)


def log_odds(agreements, m, u):
    return sum(
        math.log2(x / y if bit == "1" else (1 - x) / (1 - y))
        for bit, x, y in zip(agreements, m, u)
    )


def fs_weight(agreements, counts):
    return log_odds(agreements, [0.95] * len(counts), clamp(1 / np.array(counts)))


def epi_weight(agreements, counts):
    field_weights = [max(math.log2(0.99 * count), 0) for count in counts]
    return sum(
        weight for bit, weight in zip(agreements, field_weights) if bit == "1"
    ) / sum(field_weights)


def em_fit(patterns, counts):
    """Estimate m, u and the match rate by EM from one agreement pattern per pair, excluding the birth date field."""
    agrees = np.array(
        [[bit == "1" for bit in agreements[1:]] for agreements in patterns]
    )
    m, u, p = np.full(agrees.shape[1], 0.95), clamp(1 / np.array(counts[1:])), 0.1
    for _ in range(1000):
        m_likelihood, u_likelihood = (
            np.where(agrees, rates, 1 - rates).prod(axis=1) for rates in (m, u)
        )
        g = p * m_likelihood / (p * m_likelihood + (1 - p) * u_likelihood)
        previous_params = np.r_[m, u, p]
        m, u, p = (
            clamp(g @ agrees / g.sum()),
            clamp((1 - g) @ agrees / (1 - g).sum()),
            float(clamp(g.mean())),
        )
        if abs(np.r_[m, u, p] - previous_params).max() < 1e-10:
            break
    return m.tolist(), u.tolist(), p


def match_probability(weight, match_rate):
    return match_rate * 2**weight / (match_rate * 2**weight + 1 - match_rate)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def assign_people(new_records, existing_records, score_pair):
    """Map each new row_id to (neg_pid, status); ``score_pair`` returns a pair's score, or None for a non-match."""
    candidate_links = {}
    for a, b in candidate_pairs(new_records, existing_records):
        if (score := score_pair(a, b)) is not None:
            candidate_links.setdefault(a["row_id"], []).append(
                (-score, b["row_id"], b["neg_pid"])
            )
    unlinked = [
        record for record in new_records if record["row_id"] not in candidate_links
    ]
    edges = [
        (a["row_id"], b["row_id"])
        for a, b in candidate_pairs(unlinked)
        if score_pair(a, b) is not None
    ]
    assignments = {
        row_id: (min(links)[2], "linked") for row_id, links in candidate_links.items()
    }
    for row_id, group in groups(
        {record["row_id"] for record in unlinked}, edges
    ).items():
        assignments[row_id] = (
            "L" + min(group),
            "grouped" if len(group) > 1 else "single",
        )
    return assignments


def split_strictly(line, separator=","):
    """Parse a line with ``csv.reader``; return None if it is malformed or its fields do not round-trip to it."""
    try:
        (fields,) = csv.reader(
            [line.replace("\r", "\0")], strict=True, delimiter=separator
        )
    except csv.Error:
        return None
    fields = [text.replace("\0", "\r") for text in fields] or [""]
    field_encodings = (
        [text] * ('"' not in text) + ['"' + text.replace('"', '""') + '"']
        for text in fields
    )
    line_regex = separator.join(
        f"({'|'.join(map(re.escape, encodings))})" for encodings in field_encodings
    )
    return fields if re.fullmatch(line_regex, line) else None
