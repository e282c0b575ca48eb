SELECT unnest(string_split(
    'a an and are as at be but by for if in into is it m no not of on or s such t that the their then '
    || 'there these they this to was what which will with', ' ')) AS word
