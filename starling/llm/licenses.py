"""Recognising licences in texts by their sentences.

Each sentence of a text is normalised and looked up among known licence sentences.
Sentences that hold names, or that come in many forms, are known by a phrase in them.
A licence rule is a list of sentence identifiers; it holds when a text has them in
that order, whatever stands between. Everything is a column expression, so a text
never leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and of their usual notices, by identifier.
SENTENCES = {
    "apache2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache2-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache2-use": "you may not use this file except in compliance with the License.",
    "apache2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "ccby4-notice": "Licensed under CC BY 4.0.",
    "ccbysa4-notice": "Licensed under CC BY-SA 4.0.",
    "ccbync4-notice": "Licensed under CC BY-NC 4.0.",
}
# Where several versions share their wording: the licence's name in full, and its version as normalised words.
GNU = {
    "GPL-2.0": ("gnu general public license", "2"),
    "GPL-3.0": ("gnu general public license", "3"),
    "LGPL-2.0": ("gnu library general public license", "2"),
    "LGPL-2.1": ("gnu lesser general public license", "2 1"),
    "LGPL-3.0": ("gnu lesser general public license", "3"),
    "AGPL-3.0": ("gnu affero general public license", "3"),
}
NAMED = {
    "MPL-1.1": ("mozilla public license", "1 1"),
    "MPL-2.0": ("mozilla public license", "2 0"),
    "EPL-1.0": ("eclipse public license", "1 0"),
    "EPL-2.0": ("eclipse public license", "2 0"),
}
# Phrases of normalised sentences, as regular expressions, by identifier.
PHRASES = {
    "apache2-title": r"apache license version 2 0 january 2004",
    "apache2-grant": r"under the apache license version 2 0 the license$",
    "bsd-endorse": r"used to endorse or promote products derived from this software",
    "bsd-advertise": r"all advertising materials mentioning features or use of this software",
    "isc-grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "boost-grant": r"free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by",
    "unlicense-notice": r"refer to https? (www )?unlicense org",
    "cc0-notice": r"\bcc0 1 0\b|\bcc0 public domain dedication|possible under law .*(dedicated|waived) all copyright and related",
    "cc0-waiver": r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    "ccby4-name": r"creative commons attribution 4 0 international",
    "ccbysa4-name": r"creative commons attribution sharealike 4 0 international",
    "ccbync4-name": r"creative commons attribution noncommercial 4 0 international",
} | {
    f"{license.lower()}-terms": rf"(licensed|released|distributed|available|modify it) under (the )?(terms of )?(the )?{name} (version |v ?){version}( 0)?\b(?! \d)"
    rf"|under the terms of version {version} of the {name} as published"
    rf"|{name} as published by the free software foundation (either )?version {version} of the license"
    rf"|{name} version {version} (\d+ )?(june|february|november) \d{{4}}"
    for license, (name, version) in GNU.items()
} | {
    f"{license.lower()}-terms": rf"(^|under |subject to )(the )?(terms of )?(the )?{name} (version |v ?)?{version}\b"
    for license, (name, version) in NAMED.items()
}
# Items are joined to a regular expression over the identifiers, which stand between blanks.
RULES = [
    ("Apache-2.0", ["apache2-notice"]),
    ("Apache-2.0", ["apache2-grant", "apache2-use"]),
    ("Apache-2.0", ["apache2-grant", "apache2-copy"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache2-title"]),
    # The longer BSD texts hold all of the shorter ones; what follows the shared conditions tells them apart.
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary  bsd-advertise"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary  bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary(?!  bsd-(?:advertise|endorse) )"]),
    ("ISC", ["isc-grant"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("CC-BY-4.0", ["ccby4-notice"]),
    ("CC-BY-SA-4.0", ["ccbysa4-notice"]),
    ("CC-BY-NC-4.0", ["ccbync4-notice"]),
    ("CC-BY-4.0", ["ccby4-name"]),
    ("CC-BY-SA-4.0", ["ccbysa4-name"]),
    ("CC-BY-NC-4.0", ["ccbync4-name"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-notice"]),
    *((license, [f"{license.lower()}-terms"]) for license in GNU | NAMED),
]
# Every known sentence has one of these.
ANCHORS = r"(?i)licen|permi|redistribut|advertising\W+materials|endorse\W+or|possible\W+under\W+law|\bCC0\b|creative\W+commons"
# Lines without letters part sentences too, as in comments. "Foundation; either version" and "v. 2.0" stay whole.
SENTENCE_END = r"(?<=[.;:!?])(?<!Foundation;)(?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*\n"


def normalise(sentence: Column) -> Column:
    """Lower-case words and numbers with one blank between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licences named or quoted in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``licenses`` (sorted names) and ``sentences`` (identifiers of the known sentences in
    text order, repeats included). A sentence may run over several lines, and a line
    without a full stop before it does not hide it. Null and empty texts have neither.
    """
    known = F.create_map(*(x for name, text in SENTENCES.items() for x in (normalise(F.lit(text)), F.lit(name))))

    def words(sentence: Column) -> Column:
        last_line = F.substring_index(sentence, "\n", -1)
        return F.struct(normalise(sentence).alias("all"), normalise(last_line).alias("last_line"))

    def identify(sentence: Column) -> Column:
        looked_up = [F.try_element_at(known, sentence[part]) for part in ("all", "last_line")]
        return F.coalesce(*looked_up, *(F.when(sentence["all"].rlike(phrase), F.lit(name)) for name, phrase in PHRASES.items()))

    parts = F.filter(F.split("text", SENTENCE_END), lambda part: part.rlike(ANCHORS))
    names = F.filter(F.transform(F.transform(parts, words), identify), lambda name: name.isNotNull())
    none = F.array().cast("array<string>")
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.when(F.col("text").rlike(ANCHORS), names).otherwise(none).alias("sentences"),
    )
    order = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    held = [F.when(order.rlike(".*".join(f" {name} " for name in rule)), F.lit(license)) for license, rule in RULES]
    licenses = F.array_sort(F.array_distinct(F.array_compact(F.array(*held))))
    return found.select("doc_id", F.when(F.size("sentences") > 0, licenses).otherwise(none).alias("licenses"), "sentences")
