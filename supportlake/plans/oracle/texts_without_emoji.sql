-- Document bodies without emoji and decorative symbols, doubled spaces closed.
SELECT doc_uid, doc_type,
  regexp_replace(regexp_replace(regexp_replace(body,
    '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{2300}-\x{23FF}\x{25A0}-\x{25FF}\x{FE00}-\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}\x{3030}\x{303D}\x{3297}\x{3299}]',
    '', 'g'), ' {2,}', ' ', 'g'), '(?m) +$', '', 'g') AS text
FROM ({documents})
