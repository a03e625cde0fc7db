"""Licence texts, source headers and short notices, as their licences or their authors word them.

Each entry has the licence's SPDX name, a word that must stand in a match (for
texts whose wording names the licence), and the text.
"""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the
Free Software Foundation, either version {} of the License, or (at your option) any later version."""
GNU_FILE = """GNU {} PUBLIC LICENSE Version {} Copyright (C) {} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed."""

LICENSE_TEXTS = [
    ("MIT", "", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "Licensed under the MIT License"),
    ("MIT", "mit", "This project is licensed under the terms of the MIT license"),
    ("ISC", "", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", "", f"{BSD_TWO_CLAUSES} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "endorse", f"""{BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. {BSD_DISCLAIMER}"""),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("Apache-2.0", "apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "Released under the Apache License 2.0"),
    ("Apache-2.0", "apache", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-2.0", "2", GNU_HEADER.format("General", "2")),
    ("GPL-3.0", "3", GNU_HEADER.format("General", "3")),
    ("LGPL-2.1", "lesser", GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", "lesser", GNU_HEADER.format("Lesser General", "3")),
    ("AGPL-3.0", "affero", GNU_HEADER.format("Affero General", "3")),
    ("GPL-2.0", "1991", GNU_FILE.format("GENERAL", "2, June 1991", "1989, 1991")),
    ("GPL-3.0", "general", GNU_FILE.format("GENERAL", "3, 29 June 2007", "2007")),
    ("LGPL-3.0", "lesser", GNU_FILE.format("LESSER GENERAL", "3, 29 June 2007", "2007")),
    ("AGPL-3.0", "affero", GNU_FILE.format("AFFERO GENERAL", "3, 19 November 2007", "2007")),
    ("GPL-2.0", "2", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "3", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "lesser", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "affero", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "mozilla", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "sharealike", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "noncommercial", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-4.0", "by", "licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "sa", "licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "nc", "licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "cc0", "licensed under CC0 1.0 Universal"),
]
