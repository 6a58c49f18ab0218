"""Plain-Python statements of the delivered-CSV rules, used to check the Spark operators."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

STANDARD = ["ano", "uf", "regiao", "renda_media", "populacao", "salario_minimo",
            "renda_em_sal_min", "renda_total_estimada"]
INT_RE = re.compile(r"^[+-]?[0-9]+$")
NUM_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def files_of(rows):
    files = defaultdict(dict)
    for arquivo, linha, texto in rows:
        files[arquivo][linha] = texto
    return files


def body(t):
    return t[:-1] if t.endswith("\r") else t


def header(lines):
    return body(lines[1]).split(",")


def norm(names):
    return [re.sub(r"^\s+|\s+$", "", n).lower() for n in names]


def data(lines):
    return [(k, body(v).split(",")) for k, v in sorted(lines.items()) if k > 1 and body(v) != ""]


def normalize_columns(files):
    out = {}
    for f, lines in files.items():
        n = norm(header(lines))
        out[f] = (n, len(set(n)) == len(n))
    return out


def header_audit(files):
    out = {}
    for f, lines in files.items():
        n = norm(header(lines))
        pos = [STANDARD.index(x) for x in n if x in STANDARD]
        out[f] = (len(n), [c for c in STANDARD[:6] if c not in n], [x for x in n if x not in STANDARD],
                  sorted({x for x in n if n.count(x) > 1}), pos == sorted(pos), lines[1].endswith("\r"))
    return out


def infer_types(files):
    out = {}
    for f, lines in files.items():
        names = header(lines)
        rows = [r for _, r in data(lines) if len(r) == len(names)]
        for i, name in enumerate(names):
            vals = [r[i] for r in rows if r[i] != ""]
            if not vals:
                t = "string"
            elif all(INT_RE.match(v) and -2**31 <= int(v) < 2**31 for v in vals):
                t = "int"
            elif all(INT_RE.match(v) and -2**63 <= int(v) < 2**63 for v in vals):
                t = "bigint"
            elif all(NUM_RE.match(v) for v in vals):
                t = "double"
            else:
                t = "string"
            out[(f, i + 1)] = (name, t)
    return out


KINDS = [("int", 32), ("str", 0), ("str", 0), ("dec", (12, 2)), ("int", 64), ("int", 32),
         ("dec", (10, 2)), ("dec", (20, 2))]


def _parses(v, kind, arg):
    if v == "" or kind == "str":
        return True
    if kind == "int":
        return bool(INT_RE.match(v)) and -2**(arg - 1) <= int(v) < 2**(arg - 1)
    if not NUM_RE.match(v):
        return False
    try:
        d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return abs(d) < Decimal(10) ** (arg[0] - arg[1])


def scan_typed(files):
    out = {}
    for f, lines in files.items():
        rows = [r for _, r in data(lines)]
        bad = any(len(r) > 8 or not all(_parses(v, *KINDS[i]) for i, v in enumerate(r)) for r in rows)
        out[f] = ("failed", 0) if bad else ("ok", len(rows))
    return out


def etl_report(files):
    out = {}
    for f, lines in files.items():
        n = norm(header(lines)) if 1 in lines else []
        rows = [r for _, r in data(lines)]

        def get(r, name):
            return r[n.index(name)] if name in n and n.index(name) < len(r) else None

        def num(v):
            return float(v) if v is not None and NUM_RE.match(v) else None

        if len(set(n)) != len(n):
            failed = ["duplicate_columns"]
        else:
            failed = []
            if "uf" not in n or "regiao" not in n:
                failed.append("missing_columns")
            if any(not (get(r, "ano") and INT_RE.match(get(r, "ano")) and 2010 <= int(get(r, "ano")) <= 2100)
                   for r in rows):
                failed.append("period_range")
            if any(not ((num(get(r, "renda_media")) or 0) > 0 and (num(get(r, "populacao")) or 0) > 0)
                   for r in rows):
                failed.append("positive")
            if any(len(r) != len(n) for r in rows):
                failed.append("field_count")
        failed.sort()
        ok = not failed
        out[f] = ("ok" if ok else "failed", failed, len(rows), len(rows) if ok else 0)
    return out
