"""Texts of common licences, and the names by which notices refer to licences."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""

BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

FULL_TEXTS = [
    ("BSD-2-Clause", BSD_START + BSD_END), ("BSD-2-Clause", "BSD 2-Clause License\n\n" + BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_NAMES + BSD_END), ("BSD-3-Clause", "BSD 3-Clause License\n\n" + BSD_START + BSD_NAMES + BSD_END), ("Apache-2.0", APACHE_HEADER),
    ("MIT", MIT), ("MIT", "MIT License\n\n" + MIT), ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("ISC", ISC), ("ISC", "ISC License\n\n" + ISC), ("Zlib", ZLIB), ("Zlib", "zlib License\n\n" + ZLIB),
]

# Names in one spelling each; the canonical form takes care of the others.
NOTICE_NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("MIT", "MIT License"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("GPL-2.0", "GNU General Public License, Version 2"), ("GPL-3.0", "GNU General Public License, Version 3"), ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3"), ("AGPL-3.0", "GNU Affero General Public License, Version 3"),
    ("CC0-1.0", "CC0 1.0"), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"), ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
]

# Digests of the canonical forms of the official texts, which are too long to be kept here.
TEXT_DIGESTS = [
    ("Apache-2.0", "f70e3fc70320e84468d63664270bfc79c87be7dec023c4ff5707f1f92aa59fb3"),
    ("Artistic-1.0-Perl", "22d243c2fc90be48e05353a423c45b7c3be42e06805d8ad73eb2a4debe364967"),
    ("BSD-3-Clause", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("CC0-1.0", "43ab379ac66c5f87198465962025d2e7427ccf34f5bdb1c59b714ee4b6d8d3ad"),
    ("GFDL-1.2", "c8ef746bb357331d7f8f1e861ba7f29cc477aa430896d01be657529775b3b7cb"),
    ("GFDL-1.3", "6b4a75fbb70d5e37dfa49facaea96a32d68f8cc1d8d52211488f4850b429bc7c"),
    ("GPL-1.0", "0f88c557f5af94b65395aba51a77f711539c241fe4fa6a3dc79ed56c70da9c6f"),
    ("GPL-2.0", "4309a0d85594955bff265037fa7bb1507f8441d313ad3d6be444ab138c3c4722"),
    ("GPL-3.0", "344bbeec5881dd084c8a85c5b4adb7f33ba27ef686fdee26a0e764a512d3dc63"),
    ("LGPL-2.0", "fd035ed41dd5ec4a3efe26fbef21b10370cbeb95cec79274f958e0e0f12e3518"),
    ("LGPL-2.1", "de7ecd5531574cb951e6bd463c91eba00cae5b6162c55e32fc1d84bfbf3a609e"),
    ("LGPL-3.0", "35b408d6ce0ea5905427bded0e6087a8dc607d6d665153b2cf9e9cf02558bd05"),
    ("MPL-1.1", "3dbede70072e1ab1d5757e5d27d23954ab6d3d52f846f7035000e4c476d97afe"),
    ("MPL-2.0", "59e70541cfaf5b800695c4795537aec2c56b5f85b686a39221520f4c0ee8fb0f"),
]
