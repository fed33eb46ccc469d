"""Find licence notices by their sentences, with DataFrame functions only.

A text becomes a row of lower-case words with marks where a sentence may end.
Known notices are looked up in it by their words: a notice counts where it
stands between two marks, whatever marks lie within. So neither its own colons
nor its line breaks matter. A licence is recognised where the identifiers of
its rule follow each other in the text. Other sentences may stand between them.

Sentences end at ``.``, ``;``, ``:``, ``!`` or ``?`` before white space, at an
empty line, and at a line break before a capital letter, since notices often
stand on lines of their own. Comment signs at the start of a line do not count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences by identifier, as they appear in notices.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission."
    ),
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version."
    ),
    # What stands before the colon or semicolon names the program and differs.
    **{
        name: (
            f"you can redistribute it and/or modify it under the terms of the GNU {licence} as published by the Free"
            f" Software Foundation{version}"
        )
        for kind, licence, versions in [
            ("gpl", "General Public License", ["2", "3"]),
            ("lgpl", "Lesser General Public License", ["2.1", "3"]),
            ("agpl", "Affero General Public License", ["3"]),
        ]
        for v in versions
        for name, version in [
            (f"{kind}{v}-later", f"; either version {v} of the License, or (at your option) any later version."),
            (f"{kind}{v}-only", f"; version {v} of the License."),
        ]
    },
    "gpl2-kernel": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as"
        " published by the Free Software Foundation."
    ),
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl2-header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"
    ),
    "epl2-header-v": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0."
    ),
    "epl1-header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"
    ),
    "bsl-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
        ' and accompanying documentation covered by this license (the "Software") to use, reproduce, display,'
        " distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to"
        " permit third-parties to whom the Software is furnished to do so, all subject to the following:"
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and"
        " to alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-nd": "Licensed under CC BY-NC-ND 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "reserved": "All rights reserved.",
}



def _gnu_names(licence: str, short: str, version: str) -> list[str]:
    """Usual names of a version of a GNU licence."""
    versions = [version] if "." in version else [version, f"{version}.0"]
    names = [f"{name}{sign}{v}" for name in (licence, short) for sign in (" version ", " v", " ") for v in versions]
    return [f"{gnu}{n}" for n in [*names, *(f"{short}v{v}" for v in versions)] for gnu in ("", "GNU ")]


# Names of licences in short forms such as "This project is licensed under the MIT License."
NAMES = {
    "apache-name": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2.0 License"],
    "mit-name": ["MIT License", "MIT"],
    "isc-name": ["ISC License", "ISC"],
    "bsd2-name": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "bsd3-name": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "gpl2-name": _gnu_names("General Public License", "GPL", "2"),
    "gpl3-name": _gnu_names("General Public License", "GPL", "3"),
    "lgpl2.1-name": _gnu_names("Lesser General Public License", "LGPL", "2.1"),
    "lgpl3-name": _gnu_names("Lesser General Public License", "LGPL", "3"),
    "agpl3-name": _gnu_names("Affero General Public License", "AGPL", "3"),
    "mpl2-name": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "epl1-name": ["Eclipse Public License 1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "epl2-name": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "bsl-name": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"],
    "zlib-name": ["zlib License", "zlib/libpng License"],
    "unlicense-name": ["Unlicense"],
}
# Creative Commons licences by the terms that follow "Attribution".
_CREATIVE_COMMONS = {
    "BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial",
    "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives",
}
NAMES |= {
    f"cc-{kind.lower()}-name": [
        f"Creative Commons Attribution{terms} 4.0 International{end}" for end in (" License", " Public License", "")
    ]
    for kind, terms in _CREATIVE_COMMONS.items()
}
NAMES |= {i.replace("-name", "-later-name"): [f"{n} or {x}" for n in names for x in ("later", "any later version", "at your option any later version")]
          for i, names in NAMES.items() if "gpl" in i}

# Licences by the sentences that make them up, in order. A notice may match several.
RULES = [
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-header", "apache-compliance"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-3.0-or-later", ["gpl3-later-name"]),
    ("GPL-3.0-only", ["gpl3-only"]),
    ("GPL-3.0-only", ["gpl3-name"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-2.0-or-later", ["gpl2-later-name"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("GPL-2.0-only", ["gpl2-kernel"]),
    ("GPL-2.0-only", ["gpl2-name"]),
    ("LGPL-2.1-or-later", ["lgpl2.1-later"]),
    ("LGPL-2.1-or-later", ["lgpl2.1-later-name"]),
    ("LGPL-2.1-only", ["lgpl2.1-only"]),
    ("LGPL-2.1-only", ["lgpl2.1-name"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-later-name"]),
    ("LGPL-3.0-only", ["lgpl3-only"]),
    ("LGPL-3.0-only", ["lgpl3-name"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later-name"]),
    ("AGPL-3.0-only", ["agpl3-only"]),
    ("AGPL-3.0-only", ["agpl3-name"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MPL-2.0", ["mpl2-name"]),
    ("EPL-1.0", ["epl1-header"]),
    ("EPL-1.0", ["epl1-name"]),
    ("EPL-2.0", ["epl2-header"]),
    ("EPL-2.0", ["epl2-header-v"]),
    ("EPL-2.0", ["epl2-name"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("BSL-1.0", ["bsl-name"]),
    ("Zlib", ["zlib-grant"]),
    ("Zlib", ["zlib-name"]),
    ("Apache-2.0", ["apache-name"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-name"]),
    ("BSD-2-Clause", ["bsd2-name"]),
    ("BSD-3-Clause", ["bsd3-name"]),
    ("Unlicense", ["unlicense-name"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd"]),
    ("CC0-1.0", ["cc0"]),
    ("All-Rights-Reserved", ["reserved"]),
    *((f"CC-{kind}-4.0", [f"cc-{kind.lower()}-name"]) for kind in _CREATIVE_COMMONS),
]

# Identifiers in file headers; one without "only" or "or later" means "only".
_TAGS = {f"tag-{licence}": [licence, licence.removesuffix("-only")] for licence, _ in RULES if licence != "All-Rights-Reserved"}
RULES += [(i.removeprefix("tag-"), [i]) for i in _TAGS]
_TAG = "SPDX-License-Identifier: "
_TAG_LINE = r"(SPDX-License-Identifier:[^\n]*)\n"

# Comment signs made of letters; all others vanish with the punctuation.
_COMMENT_WORD = r"(?m)^[ \t]*(?:dnl|@?rem|@?REM)(?=\s)"
_SENTENCE_END = r"[.;:!?][^\p{L}\p{N}\s]*\s|\n(?=[^\p{L}\p{N}\n]*(?:\n|\p{Lu}))"
_MARK = "|"
# What stands before and after the name in a short form, as lower-case words.
_OPENING = (
    "(?:(?:this|the) (?:source )?(?:project|software|program|library|package|code|file|work|repository|module|tool) is )?"
    "(?:licensed|released|distributed|available|made available|provided|published) under (?:(?:the|an?) )?(?:terms of (?:(?:the|an?) )?)?"
)
_CLOSING = "(?: see (?:the )?(?:accompanying )?(?:file )?(?:license|licence|copying)(?: (?:license|licence|copying|md|txt|file|for|more|full|details|information))*)?"


# The holder in this sentence can be anyone.
_ANY_HOLDER = "neither the names? of .{1,200}? nor the names of (?:its|their|any) contributors"
_THE_HOLDER = "neither the name of the copyright holder nor the names of its contributors"


def _known_sentences() -> dict[str, str]:
    """Identifiers by the words of the sentences, without short forms."""
    tags = {_words(_TAG + name): i for i, names in _TAGS.items() for name in names}
    return tags | {_words(sentence): i for i, sentence in SENTENCES.items()}


def _words(sentence: str) -> str:
    """A known sentence in lower case, with single spaces between its words."""
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def _notice_pattern() -> str:
    """Any known sentence between two marks; longer ones are tried first."""
    known = "|".join(sorted(_known_sentences(), key=len, reverse=True)).replace(_THE_HOLDER, _ANY_HOLDER)
    names = "|".join(sorted({_words(n) for names in NAMES.values() for n in names}, key=len, reverse=True))
    anywhere = f"{known}|{_OPENING}(?:{names}){_CLOSING}".replace(" ", "[ |]+")
    return rf"(?:^|\|) ?({anywhere}) ?(?=\||$)"


def marked_words(text: Column) -> Column:
    """Lower-case words with one space for each run of other characters, and marks where sentences may end."""
    # An identifier ends with its line, whatever follows.
    text = F.regexp_replace(F.regexp_replace(text, _TAG_LINE, "$1\n\n"), _COMMENT_WORD, "")
    marked = F.regexp_replace(text, _SENTENCE_END, _MARK)
    return F.trim(F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}|]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = {_words(n): i for i, names in NAMES.items() for n in names} | _known_sentences()
    ids, sentences = F.array(*map(F.lit, known.values())), F.array(*map(F.lit, known))
    found = F.regexp_extract_all(marked_words(text), F.lit(_notice_pattern()), F.lit(1))

    def identifier(notice: Column) -> Column:
        words = F.regexp_replace(F.regexp_replace(notice, "[ |]+", " "), _ANY_HOLDER, _THE_HOLDER)
        name = F.regexp_replace(F.regexp_replace(words, f"^{_OPENING}", ""), f"{_CLOSING}$", "")
        place = F.array_position(sentences, words)
        return F.element_at(ids, F.when(place > 0, place).otherwise(F.array_position(sentences, name)).cast("int"))

    return F.transform(found, identifier)


def _in_order(rule: list[str]) -> str:
    """The identifiers of a rule in this order, without its first one in between."""
    return f"(?:(?! {rule[0]} ).)*".join(f" {i} " for i in rule)


def recognised(ids: Column) -> Column:
    """Licences whose rule's identifiers occur in this order.

    Sentences that complete a rule do not count for a shorter rule within it.
    """
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    found = []
    for name, rule in RULES:
        rest = line
        for _, longer in RULES:
            if len(longer) > len(rule) and longer[: len(rule)] == rule:
                rest = F.regexp_replace(rest, _in_order(longer), " ")
        found.append(F.when(rest.rlike(_in_order(rule)), F.lit(name)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def licensed_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, sentences, licences`` for each document with at least one licence sentence.

    ``sentences`` lists the identifiers in order; ``licences`` is empty when
    they complete no rule. Null and empty texts have none. Repeated rows are
    reported as often as they occur. Everything happens within a row, so
    nothing is shuffled.
    """
    # The generator keeps Catalyst from computing the identifiers again for the filter and the rules.
    once = F.explode(F.array(sentence_ids(F.col("text"))))
    found = documents.select("doc_id", once.alias("sentences")).filter(F.size("sentences") > 0)
    return found.select("doc_id", "sentences", recognised(F.col("sentences")).alias("licences"))
