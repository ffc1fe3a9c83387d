"""Default licence name and notice templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern that assigns ``label`` to matching blocks of text.

    A block matches if it contains at least a ``min_containment`` fraction of the distinct words in
    ``text``. A ``verbatim`` template also requires all its words to appear as an exact phrase.
    """

    label: str
    text: str
    min_containment: float = 0.8
    verbatim: bool = False


def phrase_template(label: str, text: str) -> Template:
    """Create a template that requires an exact phrase match."""
    return Template(label, text, min_containment=1.0, verbatim=True)


# Names of the most common licences.
COMMON_NAMES = (
    phrase_template("gpl", "GNU General Public License"),
    phrase_template("apache", "Apache License"),
    phrase_template("cc-by", "CC BY"),
    phrase_template("mit", "MIT License"),
)

# Other licence names and markers. These differ by only a word or two, so they need exact matching.
OTHER_NAMES = (
    phrase_template("agpl", "GNU Affero General Public License"),
    phrase_template("lgpl", "GNU Lesser General Public License"),
    phrase_template("gfdl", "GNU Free Documentation License"),
    phrase_template("mpl", "Mozilla Public License"),
    phrase_template("epl", "Eclipse Public License"),
    phrase_template("bsd", "BSD License"),
    phrase_template("cc-by", "Creative Commons Attribution"),
    phrase_template("cc-by-nc", "CC BY-NC"),
    phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    phrase_template("cc-by-nd", "CC BY-ND"),
    phrase_template("cc-by-sa", "CC BY-SA"),
    phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    phrase_template("cc0", "CC0 1.0"),
    phrase_template("all-rights-reserved", "All rights reserved"),
)

# Grant clauses of public licences. These are often reflowed or reworded, so matching is fuzzy.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        # Use a stricter threshold because the MIT licence contains most of these words too.
        min_containment=0.95,
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in "
        "compliance with the License",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.95,
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
