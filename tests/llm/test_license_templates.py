from modelyard.llm import licenses
from tests.llm.support import documents
from tests.support.comparison import rows

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
  * Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
  * Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
"""
# The copyright holder's name is a placeholder.
NON_ENDORSEMENT_CLAUSE = """  * Neither the name of Example Ltd nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific
    prior written permission.
"""
NO_DERIVATIVES = """This work is licensed under the Creative Commons Attribution-NoDerivatives 4.0
International License. To view a copy of this license, visit
https://creativecommons.org/licenses/by-nd/4.0/.
"""


def test_detects_standard_notices_without_titles(spark):
    docs_df = documents(
        spark,
        enumerate(
            [BSD_CONDITIONS, BSD_CONDITIONS + NON_ENDORSEMENT_CLAUSE, NO_DERIVATIVES]
        ),
    )
    notices_df = licenses.find_notices(
        docs_df, licenses.standard_templates(spark)
    ).select("doc_id", "license")
    assert rows(notices_df) == [
        (0, "BSD-2-Clause"),
        (1, "BSD-3-Clause"),
        (2, "CC-BY-ND-4.0"),
    ]
