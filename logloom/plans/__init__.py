"""Named jobs ``job(spark, tables_dir) -> DataFrame`` over a folder of collected tables.

``logs`` – per-host and cross-host log reports; ``privacy`` – pseudonym dictionaries and
rewritten logs; ``ingest`` – the line table and per-host text folders; ``estimates`` –
approximate reports and user/host components; ``ratings`` – rating parsing, statistics and
ALS; ``streams`` – the streaming versions, run until their input is consumed.
"""
