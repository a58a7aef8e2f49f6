-- Issue bodies without script blocks (to the first closing tag) and then without simple tags.
SELECT issue_id,
       regexp_replace(regexp_replace(body, '(?is)<script.*?</script>', '', 'g'), '</?[A-Za-z][^<>]*>', '', 'g') AS text
FROM ({issues})
