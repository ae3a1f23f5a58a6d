WITH {{pulls}}
FROM pulls
