-- Document bodies with quotations unwrapped, headings and bullets normalised, bold and rules dropped.
SELECT doc_uid, doc_type,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(body,
    '(?m)^[ \t]{0,3}(?:>[ \t]?)+', '', 'g'),
    '(?m)^[ \t]{0,3}(#{1,6})[ \t]+(.*?)[ \t]*#*[ \t]*$', '\1 \2', 'g'),
    '(?m)^([ \t]*)[*+][ \t]+', '\1- ', 'g'),
    '\*\*([^*\n]+)\*\*', '\1', 'g'),
    '__([^_\n]+)__', '\1', 'g'),
    '(?m)^[ \t]*(?:(?:-[ \t]*){3,}|(?:\*[ \t]*){3,}|(?:_[ \t]*){3,})$', '', 'g') AS text
FROM ({documents})
