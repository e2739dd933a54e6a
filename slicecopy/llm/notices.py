"""Licence notices as they stand in files: a label, a phrase that no copy lacks, and the wording."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """``phrase`` is part of ``wording`` and must stand in a text word for word."""

    label: str
    phrase: str
    wording: str


NOTICES = [
    Notice("apache", "licensed under the apache license", "Licensed under the Apache License, Version 2.0"),
    Notice("mit", "released under the mit license", "Released under the MIT License"),
    Notice("mit", "licensed under the mit license", "Licensed under the MIT License"),
    Notice("gpl", "licensed under the gnu general public license", "is licensed under the GNU General Public License, version"),
    Notice("cc-by-nc", "licensed under cc by nc", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by-sa", "licensed under cc by sa", "Licensed under CC BY-SA 4.0"),
    Notice("cc-by-nd", "licensed under cc by nd", "Licensed under CC BY-ND 4.0"),
    Notice(
        "cc-by",
        "licensed under a creative commons attribution 4 0 international license",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Notice("spdx", "spdx license identifier", "SPDX-License-Identifier:"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer.",
    ),
    Notice(
        "zlib",
        "the origin of this software must not be misrepresented",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software. "
        "If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is "
        "not required.",
    ),
    Notice(
        "boost",
        "obtaining a copy of the software and accompanying documentation covered by this license",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software",
    ),
    Notice(
        "cc0",
        "waived all copyright and related or neighboring rights",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    Notice(
        "cc0",
        "overtly fully permanently irrevocably and unconditionally waives abandons and surrenders",
        "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly, fully, "
        "permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and "
        "Related Rights",
    ),
    Notice(
        "unlicense",
        "free and unencumbered software released into the public domain",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
    Notice(
        "gpl",
        "under the terms of the gnu general public license",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation",
    ),
    Notice(
        "lgpl",
        "under the terms of the gnu lesser general public license",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation",
    ),
    Notice(
        "agpl",
        "under the terms of the gnu affero general public license",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation",
    ),
    Notice(
        "mpl",
        "subject to the terms of the mozilla public license",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Notice(
        "epl",
        "made available under the terms of the eclipse public license",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
]
