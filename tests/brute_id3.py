"""A plain recursive ID3, written independently of Spark, to check the trainer."""

from __future__ import annotations

import math
from collections import Counter


def entropy(labels):
    n = len(labels)
    if n == 0:
        return 0.0
    return -sum((c / n) * math.log2(c / n) for c in Counter(labels).values())


def gain(rows, attr, target):
    n = len(rows)
    groups = {}
    for r in rows:
        groups.setdefault(r[attr], []).append(r[target])
    cond = sum(len(g) / n * entropy(g) for g in groups.values())
    return max(entropy([r[target] for r in rows]) - cond, 0.0)


def majority(rows, target):
    counts = Counter(r[target] for r in rows)
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


def id3(rows, attributes, target, domains, declared_order=False, default=None, text=str):
    """Return {path: (parent_path, depth, branch_value, split_attribute, label, n_rows)}."""
    out = {}

    def grow(rows, attrs, path, parent, depth, branch):
        n = len(rows)
        labels = {r[target] for r in rows}
        if n < 2 or not attrs or len(labels) == 1:
            label = default if n == 0 else text(majority(rows, target))
            out[path] = (parent, depth, branch, None, label, n)
            return
        if declared_order:
            best = attrs[0]
        else:
            scored = [(round(gain(rows, a, target), 9), -i, a) for i, a in enumerate(attrs)]
            best = max(scored)[2]
        out[path] = (parent, depth, branch, best, None, n)
        for v in domains[best]:
            sub = [r for r in rows if r[best] is not None and text(r[best]) == v]
            grow(sub, [a for a in attrs if a != best], f"{path}/{best}={v}", path, depth + 1, v)

    grow(rows, list(attributes), "", None, 0, None)
    return out


def spark_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)
