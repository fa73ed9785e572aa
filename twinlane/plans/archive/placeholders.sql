-- The texts that senders write in place of a value they do not have.
SELECT unnest(['No Title Data Available', 'No description available Story format', 'User Info Error',
    'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e', 'Image src error.']) AS placeholder
