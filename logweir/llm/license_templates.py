"""Templates for common licence notices, written in the markup that `licenses` compiles.

The wording follows the standard notices published by each licence's steward.
"""

_LICENSE = '<<var;match="license|licence">>'
_GRANT = '<<var;match="licensed|licenced|released|distributed|available|published|provided">> under'
_TERMS = (
    "<<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>>"
)
_CREATIVE_COMMONS = '<<var;match="CC BY|Creative Commons Attribution">>'
_NON_COMMERCIAL = '<<var;match="NC|NonCommercial|Non Commercial">>'
_SHARE_ALIKE = '<<var;match="SA|ShareAlike|Share Alike">>'
_NO_DERIVATIVES = '<<var;match="ND|NoDerivatives|NoDerivs|No Derivatives">>'
_BULLET = '<<var;match=".{0,1}">>'

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_BULLET} Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""


def _version_template(version: int) -> str:
    return f'<<var;match="version {version}|v {version}|v{version}|{version}">> <<beginOptional>>0<<endOptional>>'


def _gpl_template(version: int) -> str:
    publisher = "as published by the Free Software Foundation <<beginOptional>>either<<endOptional>>"
    return f"GNU General Public {_LICENSE} <<beginOptional>>{publisher}<<endOptional>> {_version_template(version)}"


# (label, phrase) pairs that identify a licence family but not a specific licence.
FAMILY_PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

# (label, notice template) pairs. A label may have multiple templates.
NOTICES = (
    ("agpl", f"GNU Affero General Public {_LICENSE}"),
    (
        "apache-2.0",
        f"<<beginOptional>>{_GRANT} {_TERMS}<<endOptional>> Apache {_LICENSE} {_version_template(2)}",
    ),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} {_BULLET} Neither the name of <<var;name="holder";match=".+">> nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    ("cc-by-4.0", f"{_CREATIVE_COMMONS} 4.0"),
    ("cc-by-nc", f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}"),
    ("cc-by-nc-nd", f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}"),
    ("cc-by-nc-sa", f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}"),
    ("cc-by-nd", f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}"),
    ("cc-by-sa", f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}"),
    ("cc0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    (
        "copyright",
        'Copyright <<var;name="year and holder";match=".+">> All rights reserved',
    ),
    ("gpl-2.0", _gpl_template(2)),
    ("gpl-3.0", _gpl_template(3)),
    (
        "isc",
        """Permission to use, copy, modify, and <<beginOptional>>or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("lgpl", f'GNU <<var;match="Lesser|Library">> General Public {_LICENSE}'),
    ("mit", f"{_GRANT} {_TERMS} MIT {_LICENSE}"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="the work";match=".+">> to deal in the <<var;match="Software|Materials">> without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies""",
    ),
    ("mpl-2.0", f"Mozilla Public {_LICENSE} {_version_template(2)}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
