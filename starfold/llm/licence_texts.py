"""Phrases and standard notices used to detect common licences. Matching ignores case and punctuation."""

# Phrases that identify a licence family, mapped to the family's label.
LICENCE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Creative Commons conditions beyond attribution, mapped from abbreviation to full name.
_CREATIVE_COMMONS_CONDITIONS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

# Standard licence headers, without their copyright lines.
MIT_NOTICE = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
BSD_NOTICE = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
ISC_NOTICE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
UNLICENSE_NOTICE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Notices and full licence names, mapped to the label of the specific licence they identify.
LICENCE_TEMPLATES = {
    MIT_NOTICE: "mit",
    APACHE_NOTICE: "apache-2.0",
    "Apache License, Version 2.0": "apache-2.0",
    **{
        GNU_NOTICE.format(name=name, version=version): label
        for label, (name, version) in _GNU_LICENCES.items()
    },
    **{
        f"{name}, version {version}": label
        for label, (name, version) in _GNU_LICENCES.items()
    },
    BSD_NOTICE: "bsd-2-clause",
    BSD_NOTICE + BSD_THIRD_CLAUSE: "bsd-3-clause",
    ISC_NOTICE: "isc",
    MOZILLA_NOTICE: "mpl-2.0",
    "Mozilla Public License, Version 2.0": "mpl-2.0",
    UNLICENSE_NOTICE: "unlicense",
    "CC0 1.0": "cc0-1.0",
    "Creative Commons Attribution": "cc-by",
    **{
        f"Creative Commons Attribution-{name}": f"cc-by-{abbrev}"
        for abbrev, name in _CREATIVE_COMMONS_CONDITIONS.items()
    },
    **{f"CC BY-{abbrev}": f"cc-by-{abbrev}" for abbrev in _CREATIVE_COMMONS_CONDITIONS},
    "All rights reserved": "all-rights-reserved",
}
