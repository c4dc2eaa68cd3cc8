"""The default catalog of license texts and one-line notices for license scanning."""

from collections.abc import Iterator
from itertools import product

# Published texts of short licenses and standard file headers, keyed by SPDX identifier.
_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under
the License.
""",
    "BSD-2-Clause": _BSD_OPENING + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_OPENING + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "GPL-3.0": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>.
""",
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}

# Digests that read_licenses() computes for the long licenses in Debian's
# /usr/share/common-licenses. Where a license has two, the second omits the "how to apply" appendix.
DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "2132d310533b586537ad67cc28b2334fc533ec4cf489177ae01f89954523c1de": "CC0-1.0",
    "15302aa3de165e6564aa1b9f22aa4465e296e6237ad1a2c207721e82e4f1833e": "GFDL-1.2",
    "89eb0715fec0c5a62277c6d749b29dcf027053008702648fc6a8326928f8b249": "GFDL-1.3",
    "3ff6a093a326ba70f411ea023b221f6e14b2da206c13f7265a16506d3eace647": "GPL-1.0",
    "142d2335ee75a7e283ff4c5e3fe374412e97cc8bc946ecef889bd1cb3b206c25": "GPL-1.0",
    "47c9c49ddea79a11c79a8f67c1d5855e911e08969b7a67b3099181bcc0f23aa0": "GPL-2.0",
    "c2d962c26115c51123a5a0bb2f54d836345179b068d2706a8e914aa1b1a7f947": "GPL-2.0",
    "9100ccdf00941d507476d6b5990a573ceefd36efe244824961a7b74ee7591e57": "GPL-3.0",
    "b2e741f0e6a6ae85816b4a68089b3600915ad316ac1117b58f20370df81b1013": "GPL-3.0",
    "ad3b1ffee7a288a6f222a75da6a851e9de59c336e15cefec7b8710f8f9b0033a": "LGPL-2.0",
    "83e563491313b95b9557de2867c7f720510d7e5edafabc7035d5e4f076858e8d": "LGPL-2.0",
    "30326623aa05837b66b6d3c3075816a3e8e6bdd081758ec41f8b58cb8eb19cbf": "LGPL-2.1",
    "970cef92b6fb7ea95886106ca24e9793c9e52462579ffc0260e7c2563812259b": "LGPL-2.1",
    "fe9af09e09aa95ccd601098e1891256124cbaa2f52ca5fb376421b114ffa755d": "LGPL-3.0",
    "ac535ac0db82cd22c627742f3a3cb75cf92a0d063003ba384a5cec7a897bc68e": "MPL-1.1",
    "109e98b5c8d18f89f7c814ef410ffa41a88d14da2516c78c71235118b64964db": "MPL-2.0",
}

# Common aliases for each license identifier.
_NAMES = {
    "0BSD": ["BSD Zero Clause", "Zero-Clause BSD"],
    "AGPL-3.0": ["AGPLv3", "GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GPLv2", "GNU GPLv2", "GNU General Public License, version 2"],
    "GPL-3.0": ["GPLv3", "GNU GPLv3", "GNU General Public License, version 3"],
    "ISC": [],
    "LGPL-2.1": ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["LGPLv3", "GNU Lesser General Public License, version 3"],
    "MIT": ["Expat"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}

# License categories from least to most restrictive, each with its identifier prefixes.
CATEGORIES = {
    "public_domain": ("0BSD", "CC0", "Unlicense"),
    "permissive": ("Apache", "BSD", "CC-BY", "ISC", "MIT", "Zlib"),
    "copyleft": ("AGPL", "CC-BY-SA", "EPL", "GFDL", "GPL", "LGPL", "MPL"),
    "restricted": ("CC-BY-NC", "CC-BY-ND"),
}

_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "published", "available")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for each license's common title variants and notices."""
    for license_id, text in TEXTS.items():
        name = f"{license_id} License"
        for title in ("", name, f"The {name}", f"The {name} ({license_id})"):
            yield license_id, title + text
    for license_id, aliases in _NAMES.items():
        for suffix in ("", "-only", "-or-later") if "GPL" in license_id else ("",):
            yield license_id, f"SPDX-License-Identifier: {license_id}{suffix}"
        for name, name_suffix in product([license_id, *aliases], ("", "License")):
            yield license_id, f"License: {name} {name_suffix}"
            for prefix_parts in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS
            ):
                yield license_id, " ".join([*prefix_parts, name, name_suffix])
