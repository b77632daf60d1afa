-- The last write of each return item, as a common table expression for other statements.
current_items AS (
    SELECT * FROM returnitems
    WHERE return_id IS NOT NULL AND orderitem_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY return_id, orderitem_id ORDER BY write_id DESC) = 1
)
