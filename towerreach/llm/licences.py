"""Licence recognition by sentences.

Sentences are normalised and looked up among known sentences of licences, which
gives a document the sequence of their identifiers. Rules, tried in order, name
a licence for identifiers that follow each other; a rule uses up what it
matched, so that a licence whose sentences are part of another's comes later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences, normalised: lower case, only letters, digits and dots inside numbers.
#: Colons and semicolons end a sentence too, so that some notices are several.
SENTENCES = {
    "licensed under the apache license version 2.0": "Apache2",
    "licensed under the apache license version 2.0 the license": "Apache2",
    "you may not use this file except in compliance with the license": "ApacheUse",
    "released under the mit license": "MITName",
    "licensed under the mit license": "MITName",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "MITPermission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MITNotice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "MITWarranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BSDPermission",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "BSDSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "BSDBinary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "BSDNames",
    "this work is licensed under the gnu general public license version 3": "GPL3",
    "this work is licensed under the gnu general public license version 2": "GPL2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "GPL3Later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "GPL2Later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "GPL3Later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "GPL2Later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "GPLTerms",
    "either version 3 of the license or at your option any later version": "AnyLater3",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3": "GPL3",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3 of the license": "GPL3",
    "you can redistribute it and or modify it under the terms of the gnu general public license version 3 as published by the free software foundation": "GPL3",
    "version 3 of the license": "Version3",
    "version 3": "Version3",
    "either version 2 of the license or at your option any later version": "AnyLater2",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2": "GPL2",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2 of the license": "GPL2",
    "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation": "GPL2",
    "version 2 of the license": "Version2",
    "version 2": "Version2",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "LGPLTerms",
    "either version 2.1 of the license or at your option any later version": "AnyLater21",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2.1 of the license or at your option any later version": "LGPL21Later",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "LGPL3Later",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "AGPLTerms",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version": "AGPL3Later",
    "this source code form is subject to the terms of the mozilla public license v": "MPL2",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "MPL2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "to the extent possible under law the owner has waived all copyright and related or neighboring rights to the work": "CC0",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "CC0",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "this software is provided as is without any express or implied warranty": "ZlibWarranty",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "ZlibPermission",
    "this program and the accompanying materials are made available under the terms of the eclipse public license v1.0": "EPL1",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0": "EPL2",
    "this program and the accompanying materials are made available under the terms of the eclipse public license v2.0": "EPL2",
    "this program and the accompanying materials are made available under the terms of the eclipse public license v": "EPL2",
    "licensed under cc by 4.0": "CCBY4",
    "licensed under cc by sa 4.0": "CCBYSA4",
    "licensed under cc by nc 4.0": "CCBYNC4",
    "this work is licensed under a creative commons attribution 4.0 international license": "CCBY4",
    "this work is licensed under the creative commons attribution 4.0 international license": "CCBY4",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "CCBYSA4",
    "this work is licensed under the creative commons attribution sharealike 4.0 international license": "CCBYSA4",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "CCBYNC4",
    "this work is licensed under the creative commons attribution noncommercial 4.0 international license": "CCBYNC4",
    "all rights reserved": "AllRights",
}

#: Licence, identifiers in order, and whether it lets the text be used for any purpose.
RULES = (
    ("MIT", ("MITPermission", "MITNotice", "MITWarranty"), True),
    ("MIT", ("MITName",), True),
    ("BSD-3-Clause", ("BSDPermission", "BSDSource", "BSDBinary", "BSDNames"), True),
    ("BSD-2-Clause", ("BSDPermission", "BSDSource", "BSDBinary"), True),
    ("Apache-2.0", ("Apache2", "ApacheUse"), True),
    ("Apache-2.0", ("Apache2",), True),
    ("GPL-3.0-or-later", ("GPL3Later",), False),
    ("GPL-2.0-or-later", ("GPL2Later",), False),
    ("GPL-3.0-or-later", ("GPLTerms", "AnyLater3"), False),
    ("GPL-2.0-or-later", ("GPLTerms", "AnyLater2"), False),
    ("GPL-3.0-only", ("GPLTerms", "Version3"), False),
    ("GPL-2.0-only", ("GPLTerms", "Version2"), False),
    ("GPL-3.0-only", ("GPL3",), False),
    ("GPL-2.0-only", ("GPL2",), False),
    ("LGPL-2.1-or-later", ("LGPL21Later",), False),
    ("LGPL-2.1-or-later", ("LGPLTerms", "AnyLater21"), False),
    ("LGPL-3.0-or-later", ("LGPL3Later",), False),
    ("LGPL-3.0-or-later", ("LGPLTerms", "AnyLater3"), False),
    ("AGPL-3.0-or-later", ("AGPL3Later",), False),
    ("AGPL-3.0-or-later", ("AGPLTerms", "AnyLater3"), False),
    ("MPL-2.0", ("MPL2",), False),
    ("ISC", ("ISC",), True),
    ("CC0-1.0", ("CC0",), True),
    ("Unlicense", ("Unlicense",), True),
    ("Zlib", ("ZlibWarranty", "ZlibPermission"), True),
    ("EPL-1.0", ("EPL1",), False),
    ("EPL-2.0", ("EPL2",), False),
    ("CC-BY-4.0", ("CCBY4",), True),
    ("CC-BY-SA-4.0", ("CCBYSA4",), False),
    ("CC-BY-NC-4.0", ("CCBYNC4",), False),
    ("proprietary", ("AllRights",), False),
)

#: What stands for an owner, a work or an address in a normalised sentence, and how the known sentence puts it.
PLACEHOLDERS = (
    (r"^(?:[0-9] )?neither the names? of .{1,200} (?:nor|or) the names of (?:its|their|any) contributors may", "neither the name of the copyright holder nor the names of its contributors may"),
    (r"^to the extent possible under law .{1,200} (?:has|have) waived all copyright and related or neighboring rights to .{1,200}$", "to the extent possible under law the owner has waived all copyright and related or neighboring rights to the work"),
    (r"^(this program and the accompanying materials are made available under the terms of the eclipse public license (?:v?[0-9.]+|v)) .{1,200}$", "$1"),
)

#: Every known sentence has one of these; texts without them are not split.
HINTS = ("licen", "permi", "warrant", "redistribut", "reserved", "version 2", "version 3", "public domain", "possible under law")


def normalised(sentence: Column) -> Column:
    """Lower case; runs of anything but letters, digits and dots between digits become one space; names of owners are made alike."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9]))+", " "))
    for pattern, known in PLACEHOLDERS:
        plain = F.regexp_replace(plain, pattern, known)
    return plain


def find_licences(documents: DataFrame) -> DataFrame:
    """The licences that each document (``doc_id``, ``text``) states.

    Returns ``doc_id``; ``sentences``, the identifiers of its known licence
    sentences in order; ``licences``, by the rules' order; and ``open``: null
    without a licence, else whether all of them let the text be used freely.

    A null or empty text states nothing. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    low = F.lower(text)
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | low.contains(hint)
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    identifier = lambda sentence: F.try_element_at(known, normalised(sentence))
    # A sentence may run over line breaks and names like "A. Nother Inc."; else each of its lines or pieces may be one.
    of_sentence = lambda s: F.when(identifier(s).isNotNull(), F.array(identifier(s))).otherwise(F.transform(F.split(s, r"\n|(?<=\.)\s+"), identifier))
    sentences = F.split(text, r"(?<=[!?:;])\s+|(?<=\.)(?<!\b[A-Z]\.)\s+(?![a-z])|\n\s*\n")
    named = F.filter(F.flatten(F.transform(sentences, of_sentence)), lambda x: x.isNotNull())
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(hinted, named).otherwise(F.array().cast("array<string>")).alias("sentences"))

    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in identifiers)).alias("sequence"), F.lit(free).alias("free")) for name, identifiers, free in RULES))
    start = F.struct(F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "").alias("left"), F.array().cast("array<string>").alias("names"), F.lit(True).alias("free"))

    def use(state: Column, rule: Column) -> Column:
        fits = state["left"].contains(rule["sequence"]) & ((rule["name"] != "proprietary") | (F.size(state["names"]) == 0))
        return F.struct(
            F.replace(state["left"], rule["sequence"], F.lit("|")).alias("left"),
            F.when(fits & ~F.array_contains(state["names"], rule["name"]), F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"),
            (state["free"] & (rule["free"] | ~fits)).alias("free"),
        )

    matched = found.withColumn("matched", F.when(F.size("sentences") > 0, F.aggregate(rules, start, use)))
    licences = F.coalesce("matched.names", F.array().cast("array<string>"))
    return matched.select("doc_id", "sentences", licences.alias("licences"), F.when(F.size(licences) > 0, F.col("matched.free")).alias("open"))
