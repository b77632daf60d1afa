WITH
-- include: loading/accepted_rows
,
-- include: loading/corrections
FROM corrections
