"""Default notice templates for license scanning."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A template that matches text blocks with at least the fraction ``containment`` of its distinct words.

    A ``verbatim`` template matches only when all its words appear consecutively and in order.
    """

    label: str
    text: str
    containment: float = 0.8
    verbatim: bool = False

    def __post_init__(self) -> None:
        if not self.words or not 0 < self.containment <= 1:
            raise ValueError(
                f"the template for {self.label} needs words and a containment in (0, 1]"
            )

    @property
    def words(self) -> list[bytes]:
        """The template's words, tokenized the same way as scanned text."""
        return re.findall(rb"[0-9a-z\x80-\xff]+", self.text.encode().lower())


def verbatim_template(label: str, text: str) -> LicenseTemplate:
    """Create a template that must match word for word."""
    return LicenseTemplate(label, text, containment=1.0, verbatim=True)


BASE_PHRASES = (
    verbatim_template("mit", "under the mit license"),
    verbatim_template("apache-2", "apache license version 2"),
    verbatim_template("cc-by-nc", "cc by nc"),
)

# Public license names and identifying sentences from their standard notices.
NOTICE_TEMPLATES = (
    verbatim_template("agpl", "GNU Affero General Public License"),
    verbatim_template("all-rights-reserved", "All rights reserved"),
    verbatim_template("cc-by-sa", "CC BY-SA"),
    verbatim_template("cc0", "CC0 1.0"),
    verbatim_template("gpl", "GNU General Public License"),
    verbatim_template("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "apache-2", "Licensed under the Apache License, Version 2.0", containment=1.0
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", containment=1.0
    ),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", containment=1.0
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        containment=0.9,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        containment=0.9,
    ),
)
