"""Jobs and reports built from the library's pieces.

* ``curation`` - job 1 (raw answers or older files to the curated store) and its reruns.
* ``serving`` - job 2 (curated store to the serving table: audit, quarantine, append/replace/upsert).
* ``refresh`` - both jobs chained for the periods touched by newly landed files.
* ``reports`` - dashboards and analyses over the curated store.
* ``raw_reports`` - decode, age, lateness and file profiles straight from raw answers.
* ``panel`` - respondents followed across months (latest answers, transitions, households).
* ``audits`` - width checks, quarantine preview, load audit and reconciliation.
* ``model`` - admission-risk logistic regression.
* ``sql`` - reference SQL that states what each report returns, used by the tests.
"""
