"""Licence notices in texts, by likeness to known templates.

A text is normalised to lower-case words, whatever its line breaks, and windows
of it are compared with each template by the Dice coefficient over word bigrams.
A window that takes in one more bigram of the template never gets less like it,
and one more other bigram never makes it more like it.  So the best window begins
where a run of template bigrams begins and ends with one of them, and no others are
compared.  Sets of sizes a and b reach a coefficient d only if they share at least
b * d / (2 - d) bigrams; windows with fewer are left out before they are compared.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.arrays import once
from starweave.llm.names import unused

MIN_DICE = 0.8

# Public licence notices as projects state them in a line or a file header.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    "MIT": ("Released under the MIT License.",
            "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}


def _with_full_texts(notices: dict[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    """``notices`` and, where one is at hand, the full text of each licence."""
    full = {f.stem: f.read_text("utf-8") for f in (Path(__file__).parent / "license_texts").glob("*.txt")}
    return {name: (*texts, full[name]) if name in full else texts for name, texts in notices.items()}


TEMPLATES = _with_full_texts(NOTICES)


def bigrams(text: Column) -> Column:
    """Pairs of neighbouring words of a text in lower case, in their order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return once(words, lambda ws: F.zip_with(F.slice(ws, 1, F.greatest(F.size(ws) - 1, F.lit(0))),
                                             F.slice(ws, 2, F.greatest(F.size(ws) - 1, F.lit(0))),
                                             lambda a, b: F.concat_ws(" ", a, b)))


def _earlier(pairs: Column) -> Column:
    """Place of each bigram's previous occurrence in the text, -1 for the first."""
    def linked(places: Column) -> Column:
        return F.transform(places, lambda p, k: F.struct(p["at"].alias("at"), F.when(
            (k > 0) & (F.get(places, k - 1)["pair"] == p["pair"]), F.get(places, k - 1)["at"]).otherwise(-1).alias("before")))
    places = F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("at")))
    return F.transform(F.sort_array(once(F.sort_array(places), linked)), lambda p: p["before"])


def _template_bigrams(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _least_shared(own: set[str], min_dice: float) -> int:
    return max(1, math.ceil(len(own) * min_dice / (2 - min_dice) - 1e-9))


def _among(pairs: str, own: set[str]) -> str:
    """SQL text telling for each of ``pairs`` whether it is in ``own``.  Bigrams are words of letters
    and digits, so they need no escapes; Spark reads one text much faster than thousands of values."""
    return f"transform({pairs}, pair -> pair IN ({', '.join(repr(b) for b in sorted(own))}))"


def _best_dice(pairs: str, earlier: Column, template: list[str], min_dice: float) -> Column:
    """Likeness of the window of column ``pairs`` most like a template; null below ``min_dice``.

    From each begin the window grows word by word.  A bigram is new to it if its previous
    occurrence lies before the begin, so two counts and the best likeness are all that is kept.
    """
    own = set(template)
    least = _least_shared(own, min_dice)
    # Room for other words in between, and for repeated ones.
    longest = math.ceil(len(template) * (2 - min_dice) / min_dice) + 2

    def grow(seen: Column, shared: Column) -> Column:
        return F.struct((seen["every"] + 1).alias("every"), (seen["shared"] + shared).alias("shared"),
                        F.greatest(seen["best"], dice(seen)).alias("best"))

    def dice(seen: Column) -> Column:
        return 2.0 * seen["shared"] / (seen["every"] + len(own))

    def best(places: Column, hits: Column) -> Column:
        begins = F.array_compact(F.transform(hits, lambda p, k: F.when(
            ((k == 0) | (F.get(hits, k - 1) != p - 1)) & (F.get(hits, k + (least - 1)) < p + longest), p)))
        nothing = F.struct(F.lit(0).alias("every"), F.lit(0).alias("shared"), F.lit(0.0).alias("best"))
        return F.array_max(F.transform(begins, lambda begin: F.aggregate(
            F.filter(F.slice(places, begin + 1, F.lit(longest)), lambda place: place < begin * 2), nothing,
            lambda seen, place: grow(seen, place.bitwiseAND(1)), lambda seen: F.greatest(seen["best"], dice(seen)))))

    def compared(known: Column) -> Column:
        hits = F.array_compact(F.transform(known, lambda k, i: F.when(k, i)))
        # One number a place: twice its previous occurrence, and one more for the template's bigrams.
        places = F.zip_with(earlier, known, lambda e, k: e * 2 + k.cast("int"))
        return once(hits, lambda hits: F.when(F.size(hits) >= least, once(places, lambda places: best(places, hits))))

    return once(once(F.expr(_among(pairs, own)), compared), lambda found: F.when(found >= min_dice, found))


def scan_licenses(docs: DataFrame, text_col: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """Every row of ``docs`` without its text, plus ``licenses``: an array of
    (license, dice), one entry per licence with its best likeness, by name.

    A text without a notice, an empty and a null text have an empty array.
    Repeated rows stay, and an input column named ``licenses`` is replaced.
    """
    known = {name: [_template_bigrams(t) for t in texts] for name, texts in sorted(templates.items())}
    # A text like a template lacks few of its bigrams, so it has one of any choice of
    # more than those.  Long bigrams are the rarest.
    telling = set()
    for own in (set(t) for texts in known.values() for t in texts):
        telling |= set(sorted(own, key=lambda b: (-len(b), b))[:len(own) - _least_shared(own, min_dice) + 1])

    def stated(earlier: Column) -> Column:
        found = [F.struct(F.lit(name).alias("license"),
                          F.array_max(F.array(*[_best_dice(pairs, earlier, t, min_dice) for t in texts])).alias("dice"))
                 for name, texts in known.items()]
        return F.filter(F.array(*found), lambda f: f["dice"].isNotNull())

    pairs = unused(docs.columns, "_pairs")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    none = F.array().cast("array<struct<license:string,dice:double>>")
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "licenses")]
    licenses = F.when(F.exists(F.expr(_among(pairs, telling)), lambda told: told), once(_earlier(F.col(pairs)), stated))
    return docs.select(*rest, bigrams(text).alias(pairs)).select(*rest, F.coalesce(licenses, none).alias("licenses"))
