"""Names and standard notices of common licenses, as officially published."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license name (matched exactly) or license notice (fuzzy-matched)."""

    label: str
    text: str
    is_name: bool = False


COMMON_NAMES = (
    Template("gpl", "GNU General Public License", is_name=True),
    Template("apache", "Apache License", is_name=True),
    Template("cc-by", "CC BY", is_name=True),
    Template("mit", "MIT License", is_name=True),
)

TEMPLATES = (
    *COMMON_NAMES,
    Template("lgpl", "GNU Lesser General Public License", is_name=True),
    Template("agpl", "GNU Affero General Public License", is_name=True),
    Template("mpl", "Mozilla Public License", is_name=True),
    Template("cc-by-nc", "CC BY-NC", is_name=True),
    Template("cc-by-nd", "CC BY-ND", is_name=True),
    Template("cc-by-sa", "CC BY-SA", is_name=True),
    Template("all-rights-reserved", "All rights reserved", is_name=True),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
)
