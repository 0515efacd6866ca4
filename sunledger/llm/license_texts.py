"""Licence names, notices and templates used to generate the licence classifier's training data."""

import random
import re
from itertools import product

UNKNOWN, PROPRIETARY = "unknown", "proprietary"

# The names used to cite each family's licences. Version numbers are ignored when matching.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT licence", "Expat License"),
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "BSD": (
        "BSD 3-Clause License",
        "3-clause BSD license",
        "BSD license",
        "BSD-3-Clause",
    ),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL-3.0", "GPLv2", "GPLv3"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPLv2",
        "LGPLv3",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "ISC": ("ISC License",),
    "PSF": ("Python Software Foundation License", "PSF-2.0"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0", "Unlicense"),
}

# Excerpts from the standard licence notices. Brackets mark required phrases that near misses lack.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, [to deal in the Software without"
        " restriction]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, [to deal in the Software without"
        " restriction], including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, subject to the"
        " following conditions",
        "[SPDX-License-Identifier: MIT]",
    ),
    "Apache": (
        "Licensed under the [Apache License], Version 2.0 (the License); you may not use this file"
        " except in compliance with the License.",
    ),
    "BSD": (
        "[Redistribution and use in source and binary forms], with or without modification, are"
        " [permitted] provided that the following conditions are met",
        "Use of this source code is governed by a [BSD-style license]",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the [GNU General Public License] as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the [GNU Lesser General Public License] as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the [GNU Affero General Public License] as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    "ISC": (
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose with"
        " or without fee] is hereby granted",
    ),
    "public-domain": (
        "This is free and unencumbered software released [into the public domain].",
        "This work is [dedicated to the public domain].",
    ),
    PROPRIETARY: (
        "[All rights reserved].",
        "[No part of this] publication [may be reproduced] without prior written permission.",
        "[Proprietary and confidential]. Unauthorized copying is strictly prohibited.",
    ),
}

# Text that often precedes a notice in the same paragraph.
COPYRIGHT_PREFIXES = (
    "",
    "Copyright the authors.",
    "Copyright (c) the authors. All rights reserved.",
)

# Sentences that apply the named licence to a work.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "The text is available under {}.",
    "Published under the {}; see the LICENSE file for details.",
    "Use of this source code is governed by the {}.",
    "Copyright the authors. Made available under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under the {}, version 3 or any later version.",
    "All rights reserved. Distributed under the {}.",
)

# A one-word name could refer to a web server or a topic, so it only counts within these phrases.
CITATION_TEMPLATES = (
    "Identifier: {}",
    "License: {}",
    "under {}",
    "under the {}",
    "terms of the {}",
)

# Sentences that mention the named licence without granting it.
MENTION_TEMPLATES = (
    "What is the difference between the {} and other licenses?",
    "The article discusses the history of the {}.",
    "Critics argue that the {} is hard to understand.",
    "This work is not licensed under the {}.",
    "This license is compatible with the {}.",
    "You can combine it with other software that is released under the {}.",
    "The agreement consists of the {}, modified to change its scope.",
)

# Sentences that share vocabulary with licence notices but grant no known licence.
HARD_NEGATIVES = (
    "She studied at MIT and now works in public health.",
    "Er kam mit dem Zug.",
    "The Apache helicopter was released from service.",
    "You need a driving license to use this car.",
    "The general public may attend free of charge.",
    "All seats are reserved.",
    "Human rights apply to all.",
    "The premises are licensed under the local alcohol act.",
    "Version 2.0 of the software was released last week.",
    "The prisoner was released under strict conditions.",
    "The gnu is a large antelope.",
    "This domain is available for public use.",
    "The House of Commons published a creative proposal.",
    "This work is licensed under the Example Company Evaluation Agreement.",
    "Licensed under the Sample Community License, Version 1.0.",
    "Released under a custom license.",
    "Licensed under the Sample License, Version 2.0 (the License); you may not use this file except"
    " in compliance with the License.",
    "The Apache Software Foundation",
    "Install the Apache server.",
    "Permission to park is granted to any person with a permit.",
    "Copy the source file and modify the program.",
)


def _list_family_name_pairs() -> list[tuple[str, str]]:
    return [(family, name) for family, names in LICENSE_NAMES.items() for name in names]


def _is_one_word(name: str) -> bool:
    return re.fullmatch(r"\w+(-[\d.]+)?", name) is not None


def templates() -> list[tuple[str, str, str]]:
    """Return (family, text, required phrases) for every template that can confirm a prediction."""
    name_templates = [
        (family, template.format(name), template.format(name))
        for family, name in _list_family_name_pairs()
        for template in (CITATION_TEMPLATES if _is_one_word(name) else ("{}",))
    ]
    # Numbers produce no n-grams, so "0" prevents n-grams from spanning two bracketed phrases.
    return name_templates + [
        (family, text, " 0 ".join(re.findall(r"\[(.*?)]", text)))
        for family, texts in NOTICES.items()
        for text in texts
    ]


def generate_examples(variants: int = 12, seed: int = 0) -> list[tuple[str, str]]:
    """Generate labelled paragraphs, augmenting all but grants and headings with word dropout."""
    rng = random.Random(seed)
    family_name_pairs = _list_family_name_pairs()
    examples = [
        (family, grant.format(name))
        for (family, name), grant in product(family_name_pairs, GRANT_TEMPLATES)
    ]
    examples += [
        (family, heading)
        for family, heading in family_name_pairs
        if not _is_one_word(heading)
    ]
    for (_, name), mention in product(family_name_pairs, MENTION_TEMPLATES):
        words = mention.split()
        words.remove(
            rng.choice([word for word in words if word.isalpha() and word != "not"])
        )
        examples += [
            (UNKNOWN, mention.format(name)),
            (UNKNOWN, " ".join(words).format(name)),
        ]
    for family, texts in {**NOTICES, UNKNOWN: HARD_NEGATIVES}.items():
        prefixes = COPYRIGHT_PREFIXES[:-1] if family == UNKNOWN else COPYRIGHT_PREFIXES
        for text, variant in product(texts, range(variants)):
            words = re.findall(r"\[.*?]|\S+", text)
            retained_words = [
                w for w in words if len(words) < 8 or w[0] == "[" or rng.random() > 0.1
            ]
            examples.append(
                (family, " ".join([prefixes[variant % len(prefixes)], *retained_words]))
            )
    return examples
