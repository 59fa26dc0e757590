-- Ids may be null or repeated, so each row gets a number of its own.
SELECT row_number() OVER () AS row_no, doc_id, source, text
FROM documents
