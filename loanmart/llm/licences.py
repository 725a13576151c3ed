"""Licence notices in documents, recognised sentence by sentence.

A text is cut into pieces at line breaks and sentence ends. Pieces are normalised, and runs of them
within a paragraph are looked up among known licence sentences, so it doesn't matter where a
sentence is wrapped or whether it holds a colon. The sequence of identifiers found is matched
against ordered rules. A rule names a licence when its sentences follow one another, with nothing
but unknown text between them. All of it is SQL expressions on the row itself: no join, no
shuffle, no Python workers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Identifier -> wordings. Upper and lower case, punctuation and white space don't matter.
SENTENCES: dict[str, Sequence[str]] = {
    "gpl3": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ),
    "gpl-program": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "gpl-hope": (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    "cc-by-nc-4": ("Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."),
    "cc-by-4": ("Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."),
    "cc-by-sa-4": ("Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."),
    "mit-name": ("Released under the MIT License.", "Licensed under the MIT License."),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",),
    "apache2-name": ("Licensed under the Apache License, Version 2.0.",),
    "apache2-licensed": ('Licensed under the Apache License, Version 2.0 (the "License");',),
    "apache2-comply": ("you may not use this file except in compliance with the License.",),
    "all-rights": ("All rights reserved.",),
}

#: Licence -> rules, each an ordered list of sentence identifiers.
RULES: dict[str, Sequence[Sequence[str]]] = {
    "GPL-3.0": (("gpl3",),),
    "GPL-3.0-or-later": (("gpl-program", "gpl-hope"),),
    "CC-BY-NC-4.0": (("cc-by-nc-4",),),
    "CC-BY-4.0": (("cc-by-4",),),
    "CC-BY-SA-4.0": (("cc-by-sa-4",),),
    "MIT": (("mit-name",), ("mit-grant", "mit-notice")),
    "Apache-2.0": (("apache2-name",), ("apache2-licensed", "apache2-comply")),
    "all-rights-reserved": (("all-rights",),),
}

#: A piece ends at a line break, or at .!?:; before white space.
PIECE_END = r"(?<=[.!?:;])\\s+|[\\r\\n]+"
#: Two line breaks with no letter or digit between them, up to the next paragraph's first one.
PARAGRAPH_END = r"(?>\\r\\n|[\\r\\n])[^\\p{L}\\p{N}]*[\\r\\n][^\\p{L}\\p{N}]*"
#: Unicode's paragraph separator, put before each paragraph.
PARAGRAPH = "\u2029"


def _normal(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), '[^\\\\p{{L}}\\\\p{{N}}]+', ' '))"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scan_licences(documents: DataFrame, sentences: Mapping[str, Sequence[str]] = SENTENCES,
                  rules: Mapping[str, Sequence[Sequence[str]]] = RULES) -> DataFrame:
    """All columns of ``documents`` with licence_sentences (array of position, id) and licences.

    Positions count the pieces of the text from 0; a sentence has that of its first piece. Of
    sentences that start at one piece the longest counts, and one inside another doesn't count.
    ``licences`` holds each licence once, sorted; it is empty for a null or empty text. Rules and
    sentences are parameters of a few thousand entries at most: they become part of the plan.
    """
    known = [(wording, name) for name, wordings in sentences.items() for wording in wordings]
    table = "map_from_entries(array(" + ", ".join(f"struct({_normal(_quoted(w))}, {_quoted(n)})" for w, n in known) + "))"
    starts = "concat(" + ", ".join(f"'|', {_normal(_quoted(w))}" for w, _ in known) + ")"
    # A piece has a word at least, so no sentence has more pieces than this.
    most = max(len(re.findall(r"[^\W_]+", w)) for w, _ in known)
    pieces = f"""filter(transform(split(regexp_replace(coalesce(text, ''), '{PARAGRAPH_END}', '$0{PARAGRAPH}'), '{PIECE_END}'),
        (s, i) -> named_struct('position', i, 'opens', contains(s, '{PARAGRAPH}'), 'words', {_normal('s')})), x -> x.words != '')"""
    run = "concat(a.run, ' ', y.words)"
    longer = f"""(a, y) -> if(a.run is null or y.opens or not contains({starts}, concat('|', {run})),
        named_struct('position', a.position, 'last', a.last, 'id', a.id, 'run', cast(null as string)),
        named_struct('position', a.position, 'last', if(element_at({table}, {run}) is null, a.last, y.position),
                     'id', coalesce(element_at({table}, {run}), a.id), 'run', {run}))"""
    first = f"named_struct('position', x.position, 'last', x.position, 'id', element_at({table}, x.words), 'run', x.words)"
    matches = f"""filter(transform(p, (x, k) -> if(contains({starts}, concat('|', x.words)),
        aggregate(slice(p, k + 2, {most}), {first}, {longer}), null)), x -> x.id is not null)"""
    outer = f"filter(m, (x, k) -> not exists(slice(m, greatest(k - {most}, 0) + 1, least(k, {most})), y -> y.last >= x.last))"
    # transform(array(value), name -> ...)[0] gives a value a name, so it is computed once.
    found = f"""transform(array({pieces}), p -> transform(array({matches}), m ->
        transform({outer}, x -> named_struct('position', x.position, 'id', x.id)))[0])[0]"""
    sequence = F.expr("concat(' ', array_join(transform(licence_sentences, x -> x.id), ' '), ' ')")
    matched = [
        F.when(F.greatest(*[F.contains(sequence, F.lit(f" {' '.join(rule)} ")) for rule in ordered], F.lit(False)), F.lit(name))
        for name, ordered in sorted(rules.items())
    ]
    return documents.withColumn("licence_sentences", F.expr(found)).withColumn("licences", F.array_compact(F.array(*matched)))
